-- The stored state under natural keys, which are null where the lookup fails.
SELECT previous_readings.*, ca, unit, scp
FROM previous_readings LEFT JOIN devices USING (device_id) LEFT JOIN stations USING (station_id)
