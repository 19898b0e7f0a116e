-- uses: usable_readings AS arriving
SELECT ca, unit, scp, file_date, line_no, ts, description, entry_counter, exit_counter,
       count(*) OVER (PARTITION BY ca, unit, scp, file_date) AS reading_count
FROM arriving
QUALIFY row_number() OVER (PARTITION BY ca, unit, scp, file_date ORDER BY ts DESC, line_no DESC, slot DESC) = 1
