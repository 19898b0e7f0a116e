SELECT * FROM stations LIMIT 0
