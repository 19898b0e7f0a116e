-- uses: station_days
WITH RECURSIVE fitted AS (
    SELECT 0 AS iteration, station_id, service_date, entries, 0::DOUBLE AS level, 1::DOUBLE AS factor FROM station_days
    UNION ALL
    SELECT iteration + 1, station_id, service_date, entries, new_level,
           coalesce(sum(entries) OVER same_date / nullif(sum(new_level) OVER same_date, 0), 0)
    FROM (
        SELECT *, coalesce(sum(entries) OVER station / nullif(sum(factor) OVER station, 0), 0) AS new_level
        FROM fitted
        WHERE iteration < 10
        WINDOW station AS (PARTITION BY station_id)
    )
    WINDOW same_date AS (PARTITION BY service_date)
), levels AS (
    SELECT station_id, max(level) AS level, min(service_date) AS first_date, max(service_date) AS last_date
    FROM fitted
    WHERE iteration = 10
    GROUP BY ALL
), factors AS (
    SELECT service_date, max(factor) AS factor FROM fitted WHERE iteration = 10 GROUP BY ALL
)
SELECT station_id, service_date, coalesce(station_days.entries, level * factor) AS entries,
       station_days.entries IS NULL AS estimated
FROM levels
JOIN factors ON service_date BETWEEN first_date AND last_date
LEFT JOIN station_days USING (station_id, service_date)
