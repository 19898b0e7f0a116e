-- uses: usable_readings, stored_state
WITH newest AS (SELECT * FROM usable_readings QUALIFY file_date = max(file_date) OVER ())
SELECT device_id, ca, unit, scp, greatest(stored_state.file_date, max(usable_readings.file_date)) AS last_file_date,
       ((SELECT max(file_date) FROM newest) - last_file_date)::INT AS silent_days
FROM stored_state ANTI JOIN newest USING (ca, unit, scp) LEFT JOIN usable_readings USING (ca, unit, scp)
WHERE EXISTS (FROM newest)
GROUP BY device_id, ca, unit, scp, stored_state.file_date
