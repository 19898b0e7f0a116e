-- uses: usable_readings AS arriving, stations AS stored_stations
SELECT *, false AS created FROM stored_stations
UNION ALL BY NAME
SELECT (SELECT coalesce(max(station_id), 0) FROM stored_stations)
           + row_number() OVER (ORDER BY min(file_date), ca, unit) AS station_id,
       ca, unit, true AS created
FROM arriving ANTI JOIN stored_stations USING (ca, unit)
GROUP BY ca, unit
