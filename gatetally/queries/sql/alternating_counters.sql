-- uses: counter_values
WITH neighbours AS (
    SELECT *, lag(value) OVER in_order AS earlier, lead(value) OVER in_order AS later
    FROM counter_values
    WINDOW in_order AS (PARTITION BY ca, unit, scp, file_date, counter ORDER BY ts, line_no)
)
SELECT ca, unit, scp, file_date, counter, count(*) AS zigzags, min(ts) AS first_ts, max(ts) AS last_ts,
       max(abs(value - earlier)) AS largest_jump
FROM neighbours
WHERE abs(value - earlier) >= threshold AND abs(value - later) >= threshold AND abs(earlier - later) < threshold
GROUP BY ALL
HAVING zigzags >= 3
