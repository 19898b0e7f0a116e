-- uses: station_counts
SELECT station_id, sum(entries)::BIGINT AS entries, sum(exits)::BIGINT AS exits FROM station_counts GROUP BY ALL
