-- uses: station_totals, station_distances
WITH RECURSIVE busy AS (
    SELECT * FROM station_totals WHERE entries > 0 AND exits > 0
), balanced AS (
    SELECT 0 AS iteration, origins.station_id AS origin_id, destinations.station_id AS destination_id, distance_m,
           origins.entries, destinations.exits, exp(-distance_m / 2000) AS trips
    FROM station_distances
    JOIN busy AS origins USING (station_id)
    JOIN busy AS destinations ON destinations.station_id = neighbour_id
    WHERE distance_m BETWEEN 500 AND 5000
    UNION ALL
    SELECT iteration + 1, origin_id, destination_id, distance_m, entries, exits,
           scaled * entries / sum(scaled) OVER (PARTITION BY origin_id)
    FROM (SELECT *, trips * exits / sum(trips) OVER (PARTITION BY destination_id) AS scaled FROM balanced)
    WHERE iteration < 20
)
SELECT origin_id, destination_id, distance_m, trips FROM balanced WHERE iteration = 20
