-- uses: station_counts
WITH loads AS (
    SELECT device_id, station_id,
           coalesce(sum(entries), 0)::BIGINT AS entries, coalesce(sum(exits), 0)::BIGINT AS exits,
           count(DISTINCT service_date) FILTER (entries > 0 OR exits > 0) AS active_days
    FROM devices LEFT JOIN station_counts USING (device_id, station_id)
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER ranked::INT AS rank_no, entries / nullif(sum(entries) OVER station, 0) AS entry_share,
       sum(entries) OVER ranked / nullif(sum(entries) OVER station, 0) AS cumulative_share
FROM loads
WINDOW station AS (PARTITION BY station_id), ranked AS (PARTITION BY station_id ORDER BY entries DESC, device_id)
