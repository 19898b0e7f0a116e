-- uses: device_ids
SELECT file_date, line_no, station_id, device_id, ts, description, entry_counter, exit_counter
FROM arriving JOIN device_ids USING (ca, unit, scp)
