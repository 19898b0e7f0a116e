-- uses: earlier_states
-- Each device's series in a file, baseline included, with the steps between its rows.
WITH series AS (
    SELECT *, false AS is_baseline FROM arriving
    UNION ALL BY NAME
    SELECT *, true AS is_baseline FROM earlier_states WHERE gap_days = 7
)
SELECT *, row_number() OVER in_order AS place, ts - lag(ts) OVER in_order AS elapsed_seconds,
       abs(entry_counter - lag(entry_counter) OVER in_order) AS entry_step,
       abs(exit_counter - lag(exit_counter) OVER in_order) AS exit_step
FROM series
WINDOW in_order AS (PARTITION BY ca, unit, scp, file_date ORDER BY ts, is_baseline, line_no, slot)
