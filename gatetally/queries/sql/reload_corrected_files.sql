-- uses: (stream_weekly_load), (corrected_counts), (corrected_devices)
WITH compared AS (
    SELECT * EXCLUDE (is_final), count(*) FILTER (NOT is_final) AS had, count(*) FILTER (is_final) AS has
    FROM (SELECT *, false AS is_final FROM stream_weekly_load UNION ALL SELECT *, true FROM corrected_counts)
    GROUP BY ALL
)
SELECT ca, unit, scp, station_id, device_id, coalesce(sum(has), 0)::BIGINT AS count_rows,
       coalesce(sum(has * entries), 0)::BIGINT AS entries, coalesce(sum(has * exits), 0)::BIGINT AS exits,
       sum(greatest(had - has, 0))::BIGINT AS rows_removed, sum(greatest(has - had, 0))::BIGINT AS rows_added,
       state_file_date, state_ts, entry_counter, exit_counter
FROM corrected_devices LEFT JOIN compared USING (ca, unit, scp)
GROUP BY ALL
