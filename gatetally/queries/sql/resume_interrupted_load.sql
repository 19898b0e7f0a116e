-- uses: build_warehouse, no_state AS stored_rows, state_merge
SELECT ids.ca, ids.unit, ids.scp, device_id, count(entries) AS count_rows,
       coalesce(sum(entries), 0)::BIGINT AS entries, coalesce(sum(exits), 0)::BIGINT AS exits,
       state_merge.file_date AS state_file_date, state_merge.ts AS state_ts, entry_counter, exit_counter
FROM device_ids AS ids JOIN state_merge USING (device_id) LEFT JOIN build_warehouse USING (device_id)
GROUP BY ALL
