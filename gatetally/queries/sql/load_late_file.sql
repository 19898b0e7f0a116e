-- uses: (counts_without_late_file), (stream_weekly_load)
SELECT ca, unit, scp, file_date,
       count(*) FILTER (early) AS rows_before,
       coalesce(sum(entries) FILTER (early), 0)::BIGINT AS entries_before,
       coalesce(sum(exits) FILTER (early), 0)::BIGINT AS exits_before,
       count(*) FILTER (NOT early) AS rows_after,
       coalesce(sum(entries) FILTER (NOT early), 0)::BIGINT AS entries_after,
       coalesce(sum(exits) FILTER (NOT early), 0)::BIGINT AS exits_after
FROM (SELECT *, true AS early FROM counts_without_late_file UNION ALL SELECT *, false FROM stream_weekly_load)
GROUP BY ALL
