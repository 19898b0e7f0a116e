-- uses: station_counts, located_stations
WITH weeks AS (
    SELECT file_date, station_id, floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
           sum(entries) AS entries, sum(exits) AS exits
    FROM station_counts JOIN located_stations USING (station_id)
    GROUP BY ALL
)
SELECT file_date, cell_lat, cell_lon, sum(entries)::BIGINT AS entries, sum(exits)::BIGINT AS exits,
       count(*) AS station_count, first(station_id ORDER BY weeks.entries DESC, station_id) AS top_station_id
FROM weeks
GROUP BY ALL
