-- uses: archive_readings AS arriving, state_of_all_devices AS opening_state, loaded_counts, state_merge
SELECT state_merge.* EXCLUDE (outcome), count(entries) AS added_rows,
       coalesce(sum(entries), 0)::BIGINT AS added_entries, coalesce(sum(exits), 0)::BIGINT AS added_exits
FROM state_merge LEFT JOIN loaded_counts USING (device_id)
GROUP BY ALL
