-- uses: corrected_folder AS folder_lines, parse_readings AS arriving, corrected_ids, no_state AS stored_rows, state_merge
-- The devices of either edition, with their state in the corrected folder.
SELECT corrected_ids.*, file_date AS state_file_date, ts AS state_ts, entry_counter, exit_counter
FROM corrected_ids LEFT JOIN state_merge USING (device_id)
