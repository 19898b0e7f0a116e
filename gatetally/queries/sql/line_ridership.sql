-- uses: station_days
WITH served AS (
    SELECT station_days.*,
           list_distinct([upper(code) FOR code IN regexp_extract_all(line_name, '[A-Za-z0-9]')]) AS codes,
           CASE WHEN len(codes) > 0 THEN codes ELSE ['?'] END AS lines
    FROM station_days LEFT JOIN stations USING (station_id)
)
SELECT line_code, service_date, sum(entries / len(lines)) AS entries, sum(exits / len(lines)) AS exits,
       count(*) AS station_count
FROM (SELECT *, unnest(lines) AS line_code FROM served)
GROUP BY ALL
