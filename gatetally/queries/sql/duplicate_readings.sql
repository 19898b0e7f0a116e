-- uses: usable_readings
SELECT ca, unit, scp, ts, count(*) AS copies, count(DISTINCT (entry_counter, exit_counter)) AS variants,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       max(entry_counter) - min(entry_counter) AS entry_spread, max(exit_counter) - min(exit_counter) AS exit_spread
FROM usable_readings
GROUP BY ALL
HAVING copies >= 2
