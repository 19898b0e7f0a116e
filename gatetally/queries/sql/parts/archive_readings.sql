-- uses: parse_readings
SELECT * FROM parse_readings WHERE file_date < '2017-01-01'
