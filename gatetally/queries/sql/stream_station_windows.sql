-- uses: station_counts
SELECT station_id, window_start, station_name, sum(entries)::BIGINT AS entries, sum(exits)::BIGINT AS exits,
       count(*) AS count_rows
FROM (SELECT *, (floor(ts / 14400)::BIGINT - unnest(range(6))) * 14400 AS window_start FROM station_counts)
LEFT JOIN stations USING (station_id)
GROUP BY ALL
