-- uses: device_ids, last_reading_per_file, previous_readings AS stored_rows
WITH candidates AS (
    SELECT device_id, ts, description, entry_counter, exit_counter, file_date
    FROM last_reading_per_file JOIN device_ids USING (ca, unit, scp)
    QUALIFY file_date = max(file_date) OVER (PARTITION BY device_id)
), winners AS (
    SELECT candidates.*, CASE WHEN stored_rows.ts IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM candidates LEFT JOIN stored_rows USING (device_id)
    WHERE stored_rows.ts IS NULL OR stored_rows.file_date <= candidates.file_date
)
SELECT * FROM winners
UNION ALL
SELECT device_id, ts, description, entry_counter, exit_counter, file_date, 'kept'
FROM stored_rows ANTI JOIN winners USING (device_id)
