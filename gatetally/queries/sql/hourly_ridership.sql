-- uses: station_counts
WITH totals AS (
    SELECT station_id, ts, sum(entries) AS entries, sum(exits) AS exits,
           lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS earlier,
           if(ts - earlier <= 86400, earlier, ts - 14400) AS since
    FROM station_counts
    GROUP BY station_id, device_id, ts
), hours AS (
    SELECT *, unnest(range(floor(since / 3600)::BIGINT * 3600, ts, 3600)) AS hour_start FROM totals
), shares AS (
    SELECT *, (least(ts, hour_start + 3600) - greatest(since, hour_start)) / (ts - since) AS share FROM hours
)
SELECT station_id, hour_start, sum(entries * share) AS entries, sum(exits * share) AS exits FROM shares GROUP BY ALL
