-- uses: earlier_states
WITH appearances AS (
    SELECT *, file_date = max(file_date) OVER (PARTITION BY ca, unit, scp) AS is_last,
           file_date = min(file_date) OVER (PARTITION BY ca, unit) AS is_opening
    FROM earlier_states
)
SELECT file_date, count(*) AS device_count, count(*) FILTER (gap_days IS NULL) AS new_devices,
       count(*) FILTER (gap_days = 7) AS continuing_devices, count(*) FILTER (gap_days <> 7) AS returning_devices,
       count(*) FILTER (is_last) AS last_seen_devices, count(DISTINCT (ca, unit)) FILTER (is_opening) AS new_stations
FROM appearances
GROUP BY file_date
