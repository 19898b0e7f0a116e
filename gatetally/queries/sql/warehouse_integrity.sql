-- uses: remove_replayed_counts
SELECT 'station_without_device' AS check_name, count(*) AS rows_checked,
       (SELECT count(*) FROM stations ANTI JOIN devices USING (station_id)) AS violations
FROM stations
UNION ALL
SELECT 'device_without_station', count(*), (SELECT count(*) FROM devices ANTI JOIN stations USING (station_id))
FROM devices
UNION ALL
SELECT 'device_without_state', count(*), (SELECT count(*) FROM devices ANTI JOIN previous_readings USING (device_id))
FROM devices
UNION ALL
SELECT 'state_without_device', count(*), (SELECT count(*) FROM previous_readings ANTI JOIN devices USING (device_id))
FROM previous_readings
UNION ALL
SELECT 'state_behind_counts', count(*),
       count(*) FILTER (EXISTS (
           FROM turnstile_counts WHERE device_id = state.device_id AND file_date > state.file_date))
FROM previous_readings AS state
UNION ALL
SELECT 'count_without_device', count(*), (SELECT count(*) FROM turnstile_counts ANTI JOIN devices USING (device_id))
FROM turnstile_counts
UNION ALL
SELECT 'count_out_of_range', count(*), count(*) FILTER (entries NOT BETWEEN 0 AND 6999 OR exits NOT BETWEEN 0 AND 5999)
FROM turnstile_counts
UNION ALL
SELECT 'count_repeated', count(*), count(*) - (SELECT count(*) FROM remove_replayed_counts)
FROM turnstile_counts
