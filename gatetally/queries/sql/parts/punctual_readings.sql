-- uses: parse_readings
SELECT * FROM parse_readings WHERE file_date <> '2018-01-13'
