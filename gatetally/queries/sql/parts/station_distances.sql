-- uses: located_stations
-- The haversine distance between every two located stations.
SELECT a.station_id, b.station_id AS neighbour_id,
       round(2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))))::INT AS distance_m
FROM located_stations AS a JOIN located_stations AS b ON a.station_id <> b.station_id
