-- uses: counter_values
WITH RECURSIVE steps AS (
    SELECT ca, unit, scp, counter,
           abs(value - lag(value) OVER (PARTITION BY ca, unit, scp, counter ORDER BY ts, file_date, line_no)) AS step
    FROM counter_values
    QUALIFY step IS NOT NULL
), clipping AS (
    SELECT ca, unit, scp, counter, count(*) AS step_count, 0 AS clips, list(step) AS kept FROM steps GROUP BY ALL
    UNION ALL
    SELECT ca, unit, scp, counter, step_count, clips + 1, [step FOR step IN kept IF step <= ceiling]
    FROM (SELECT *, list_avg(kept) + 4.5 * list_stddev_pop(kept) AS ceiling FROM clipping)
    WHERE list_max(kept) > ceiling
)
SELECT ca, unit, scp, counter, step_count, len(kept) AS kept_steps, list_max(kept) AS largest_kept, clips AS rounds,
       list_avg(kept) + 4.5 * list_stddev_pop(kept) AS threshold
FROM clipping
WHERE largest_kept <= threshold
