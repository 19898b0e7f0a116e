SELECT count_id, strftime(epoch_ms(ts * 1000), '%Y-%m') AS service_month,
       strftime(epoch_ms(ts * 1000), '%Y-%m-%d %H:%M:%S') AS reading_time,
       ca, unit, scp, station_name, line_name, division, latitude, longitude, description, entries, exits
FROM turnstile_counts LEFT JOIN devices USING (device_id) LEFT JOIN stations USING (station_id)
