-- uses: station_counts
WITH blocks AS (
    SELECT station_id, service_date, (hour(moment) // 4)::INT AS block_no,
           sum(entries)::BIGINT AS entries, sum(exits)::BIGINT AS exits
    FROM station_counts
    GROUP BY ALL
)
SELECT station_id, isodow(service_date)::INT AS weekday_no, block_no, count(*) AS day_count,
       avg(entries) AS mean_entries, avg(exits) AS mean_exits, median(entries) AS median_entries,
       max(entries) AS peak_entries
FROM blocks
GROUP BY ALL
