-- uses: station_days
WITH sides AS (
    SELECT station_id, splits.service_date AS shift_date, days.entries, days.service_date < shift_date AS early
    FROM station_days AS splits JOIN station_days AS days USING (station_id)
), splits AS (
    SELECT station_id, shift_date, count(*) FILTER (early) AS days_before, count(*) FILTER (NOT early) AS days_after,
           avg(entries) FILTER (early) AS mean_before, avg(entries) FILTER (NOT early) AS mean_after,
           days_before * var_pop(entries) FILTER (early) + days_after * var_pop(entries) FILTER (NOT early) AS squares
    FROM sides
    GROUP BY station_id, shift_date
)
SELECT * EXCLUDE (squares)
FROM splits
WHERE days_before >= 14 AND days_after >= 14
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY squares::DECIMAL(38, 4), shift_date) = 1
