-- uses: usable_readings
WITH blocks AS (
    SELECT *, floor((ts - epoch(file_date - 7)) / 14400) AS block FROM usable_readings
), per_device AS (
    SELECT ca, unit, scp, file_date, count(DISTINCT block) FILTER (block BETWEEN 0 AND 41) AS covered
    FROM blocks
    GROUP BY ALL
)
SELECT ca, unit, file_date, count(*) AS device_count, sum(covered)::BIGINT AS covered_blocks,
       count(*) FILTER (covered = 42) AS complete_devices, avg(covered) / 42 AS completeness
FROM per_device
GROUP BY ALL
