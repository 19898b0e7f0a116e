SELECT * FROM devices LIMIT 0
