-- uses: last_reading_per_file, no_state AS opening_state
-- For each device and file: the latest earlier state, if there is one.
WITH states AS (
    SELECT * FROM last_reading_per_file
    UNION ALL BY NAME
    SELECT * FROM opening_state ANTI JOIN last_reading_per_file USING (ca, unit, scp, file_date)
)
SELECT own.ca, own.unit, own.scp, own.file_date, states.file_date AS state_file_date,
       (own.file_date - states.file_date)::INT AS gap_days,
       states.line_no, states.ts, states.description, states.entry_counter, states.exit_counter
FROM last_reading_per_file AS own
ASOF LEFT JOIN states
    ON own.ca = states.ca AND own.unit = states.unit AND own.scp = states.scp AND own.file_date > states.file_date
