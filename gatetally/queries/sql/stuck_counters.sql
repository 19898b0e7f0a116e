-- uses: device_steps
WITH runs AS (
    SELECT *, place = count(*) OVER (PARTITION BY ca, unit, scp) AS is_last,
           place - row_number() OVER (PARTITION BY ca, unit, scp, entry_counter, exit_counter ORDER BY place) AS run
    FROM device_steps
)
SELECT ca, unit, scp, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count, entry_counter, exit_counter,
       bool_or(is_last) AS ongoing
FROM runs
GROUP BY ca, unit, scp, entry_counter, exit_counter, run
HAVING reading_count >= 3 AND end_ts - start_ts >= 86400
