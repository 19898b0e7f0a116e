WITH named_counts AS (
    SELECT *, date_trunc('month', epoch_ms(ts * 1000))::DATE AS service_month
    FROM turnstile_counts LEFT JOIN devices USING (device_id) LEFT JOIN stations USING (station_id)
)
SELECT service_month,
       CASE grouping(division, station_name) WHEN 0 THEN 'name' WHEN 1 THEN 'division' ELSE 'system' END AS grain,
       division, station_name, sum(entries)::BIGINT AS entries, sum(exits)::BIGINT AS exits,
       count(DISTINCT device_id) AS device_count
FROM named_counts
GROUP BY service_month, ROLLUP (division, station_name)
