-- uses: station_counts
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_date ORDER BY traffic DESC, station_id)::INT AS rank_no,
           traffic / nullif(sum(traffic) OVER (PARTITION BY file_date), 0) AS traffic_share
    FROM (SELECT file_date, station_id, sum(entries + exits)::BIGINT AS traffic FROM station_counts GROUP BY ALL)
)
SELECT own.file_date, own.rank_no, own.station_id, station_name, own.traffic, own.traffic_share,
       earlier.rank_no AS prior_rank
FROM ranked AS own
LEFT JOIN stations USING (station_id)
LEFT JOIN ranked AS earlier ON earlier.station_id = own.station_id AND earlier.file_date = own.file_date - 7
WHERE own.rank_no <= 10
