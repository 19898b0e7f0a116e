-- uses: station_totals, station_distances
WITH RECURSIVE links AS (
    SELECT station_id, neighbour_id FROM station_distances WHERE distance_m <= 200
    UNION
    SELECT a.station_id, b.station_id FROM stations AS a JOIN stations AS b USING (unit)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.station_id, links.neighbour_id
    FROM reachable JOIN links ON links.station_id = reachable.neighbour_id
)
SELECT reachable.station_id, min(neighbour_id) AS complex_id, count(*) AS complex_size,
       coalesce(sum(entries), 0)::BIGINT AS complex_entries
FROM reachable LEFT JOIN station_totals ON station_totals.station_id = neighbour_id
GROUP BY ALL
