-- The stored counts whose device has a station.
SELECT turnstile_counts.*, station_id, epoch_ms(ts * 1000) AS moment, moment::DATE AS service_date
FROM turnstile_counts JOIN devices USING (device_id)
WHERE station_id IS NOT NULL
