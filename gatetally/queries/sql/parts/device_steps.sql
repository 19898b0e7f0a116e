-- uses: usable_readings
-- Each device's series across files, with the steps between its rows.
SELECT *, row_number() OVER in_order AS place,
       abs(entry_counter - lag(entry_counter) OVER in_order) AS entry_step,
       abs(exit_counter - lag(exit_counter) OVER in_order) AS exit_step
FROM usable_readings
WINDOW in_order AS (PARTITION BY ca, unit, scp ORDER BY ts, file_date, line_no)
