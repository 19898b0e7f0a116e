-- uses: station_counts
SELECT station_id, service_date, sum(entries)::BIGINT AS entries, sum(exits)::BIGINT AS exits,
       count(*) AS count_rows, max(file_date) AS last_file_date
FROM station_counts
GROUP BY ALL
