-- uses: counter_values
WITH changes AS (
    SELECT *, value - lag(value) OVER (PARTITION BY ca, unit, scp, counter ORDER BY ts, file_date, line_no) AS change
    FROM counter_values
), runs AS (
    SELECT *,
           sum(if(change > 0, 1, 0)) OVER (PARTITION BY ca, unit, scp, counter ORDER BY ts, file_date, line_no) AS run
    FROM changes
)
SELECT ca, unit, scp, counter, row_number() OVER (PARTITION BY ca, unit, scp, counter ORDER BY run)::INT AS run_no,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS falls, sum(-change)::BIGINT AS total_drop
FROM runs
WHERE change < 0
GROUP BY ca, unit, scp, counter, run
HAVING falls >= 3
