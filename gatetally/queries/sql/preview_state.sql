SELECT * FROM previous_readings ORDER BY device_id LIMIT 5
