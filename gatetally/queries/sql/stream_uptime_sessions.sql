-- uses: usable_readings
WITH waits AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY ca, unit, scp ORDER BY ts) AS waited FROM usable_readings
), sessions AS (
    SELECT *, sum(if(waited > 21600, 1, 0)) OVER (PARTITION BY ca, unit, scp ORDER BY ts) AS session_no FROM waits
)
SELECT ca, unit, scp, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count
FROM sessions
GROUP BY ca, unit, scp, session_no
