-- uses: station_counts
WITH parts AS (
    SELECT *, isodow(moment) <= 5 AND moment::TIME > '06:00:00' AND moment::TIME <= '14:00:00' AS morning,
           isodow(moment) <= 5 AND moment::TIME > '14:00:00' AND moment::TIME <= '22:00:00' AS evening
    FROM station_counts
)
SELECT station_id,
       coalesce(sum(entries) FILTER (morning), 0)::BIGINT AS morning_entries,
       coalesce(sum(exits) FILTER (morning), 0)::BIGINT AS morning_exits,
       coalesce(sum(entries) FILTER (evening), 0)::BIGINT AS evening_entries,
       coalesce(sum(exits) FILTER (evening), 0)::BIGINT AS evening_exits,
       (morning_entries + evening_exits - morning_exits - evening_entries)
           / nullif(morning_entries + evening_exits + morning_exits + evening_entries, 0) AS home_index
FROM parts
GROUP BY station_id
