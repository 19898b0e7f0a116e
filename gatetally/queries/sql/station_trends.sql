-- uses: station_days
WITH weekdays AS (
    SELECT station_id, count(*) AS n, sum(entries) AS total,
           regr_sxx(entries, day_no) AS sxx, regr_sxy(entries, day_no) AS sxy, regr_syy(entries, day_no) AS syy
    FROM (SELECT *, service_date - DATE '2017-01-01' AS day_no FROM station_days)
    GROUP BY station_id, isodow(service_date)
)
SELECT station_id, sum(n)::BIGINT AS day_count, sum(total) / day_count AS mean_entries,
       sum(sxy) / sum(sxx) AS slope_per_day,
       sqrt(greatest(sum(syy) - slope_per_day * sum(sxy), 0) / day_count) AS residual_rms
FROM weekdays
GROUP BY station_id
HAVING day_count >= 14
