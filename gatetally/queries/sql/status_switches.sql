-- uses: device_steps
WITH statuses AS (
    SELECT *, coalesce(description, '') AS to_status,
           lag(to_status) OVER (PARTITION BY ca, unit, scp ORDER BY place) AS from_status
    FROM device_steps
)
SELECT ca, unit, scp, from_status, to_status, count(*) AS switches,
       count(*) FILTER (entry_step >= 7000 OR exit_step >= 6000) AS with_jump, min(ts) AS first_ts, max(ts) AS last_ts
FROM statuses
WHERE from_status <> to_status
GROUP BY ALL
