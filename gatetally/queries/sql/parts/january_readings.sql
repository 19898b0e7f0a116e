-- uses: parse_readings
SELECT * FROM parse_readings WHERE file_date BETWEEN '2018-01-01' AND '2018-02-01'
