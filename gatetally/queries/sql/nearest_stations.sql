-- uses: station_distances
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id)::INT AS rank_no,
       neighbour_id, distance_m
FROM station_distances
WHERE distance_m <= 1000
QUALIFY rank_no <= 3
