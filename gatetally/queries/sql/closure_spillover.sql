-- uses: station_days, station_distances
WITH compared AS (
    SELECT own.station_id, own.service_date, own.entries, earlier.entries AS entries_before
    FROM station_days AS own
    JOIN station_days AS earlier ON earlier.station_id = own.station_id AND earlier.service_date = own.service_date - 7
    WHERE own.station_id IN (SELECT station_id FROM located_stations)
)
SELECT closed.station_id, closed.service_date, closed.entries_before AS lost_entries,
       count(near.station_id) AS neighbour_count, coalesce(sum(near.entries), 0)::BIGINT AS neighbour_entries,
       coalesce(sum(near.entries_before), 0)::BIGINT AS neighbour_entries_before,
       (neighbour_entries - neighbour_entries_before) / closed.entries_before AS absorbed_share
FROM compared AS closed
LEFT JOIN station_distances AS pairs ON pairs.station_id = closed.station_id AND distance_m <= 1000
LEFT JOIN compared AS near ON near.station_id = neighbour_id AND near.service_date = closed.service_date
WHERE closed.entries = 0 AND closed.entries_before > 0
GROUP BY closed.station_id, closed.service_date, closed.entries_before
