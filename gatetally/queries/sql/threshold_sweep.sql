-- uses: weekly_steps
WITH steps AS (
    SELECT ca, unit, scp, file_date, place,
           unnest(['entry', 'exit']) AS counter, unnest([entry_step, exit_step]) AS step
    FROM weekly_steps
    WHERE place > 1
), candidates AS (
    SELECT counter, unnest(range(1000, 20001, 1000))::INT AS threshold FROM (VALUES ('entry'), ('exit')) AS c(counter)
), judged AS (
    SELECT counter, threshold, step, step >= threshold AS outlying,
           if(outlying, abs(step - lag(step) OVER (
               PARTITION BY ca, unit, scp, file_date, counter, threshold, outlying ORDER BY place)), step) AS value
    FROM candidates LEFT JOIN steps USING (counter)
)
SELECT counter, threshold, count(step) AS step_count, count(*) FILTER (outlying) AS outliers,
       count(*) FILTER (outlying AND value < threshold) AS repaired, outliers - repaired AS dropped,
       coalesce(sum(value) FILTER (value < threshold), 0)::BIGINT AS kept_total
FROM judged
GROUP BY counter, threshold
