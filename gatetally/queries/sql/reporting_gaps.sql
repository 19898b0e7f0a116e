-- uses: usable_readings
WITH gaps AS (
    SELECT ca, unit, scp, lag(ts) OVER (PARTITION BY ca, unit, scp ORDER BY ts) AS start_ts, ts AS end_ts
    FROM usable_readings
    QUALIFY end_ts - start_ts >= 28800
)
SELECT *, ceil((end_ts - start_ts) / 14400)::BIGINT - 1 AS missed_audits,
       (SELECT count(*) FROM usable_readings
        WHERE ca = gaps.ca AND unit = gaps.unit AND ts > start_ts AND ts < end_ts) AS station_readings
FROM gaps
