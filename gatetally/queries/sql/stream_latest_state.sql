-- uses: usable_readings
SELECT ca, unit, scp, file_date, line_no, ts, description, entry_counter, exit_counter,
       min(file_date) OVER device AS first_file_date, count(*) OVER device AS reading_count
FROM usable_readings
WINDOW device AS (PARTITION BY ca, unit, scp)
QUALIFY row_number() OVER (device ORDER BY file_date DESC, ts DESC, line_no DESC) = 1
