-- uses: station_days
SELECT own.station_id, own.service_date, own.entries,
       avg(past.entries) FILTER (own.service_date - past.service_date < 7) AS mean_7,
       avg(past.entries) FILTER (own.service_date - past.service_date < 28) AS mean_28,
       sum(past.entries)::BIGINT AS running_entries,
       max(past.entries) FILTER (own.service_date - past.service_date = 7) AS week_ago_entries,
       own.entries / nullif(week_ago_entries, 0) AS week_ratio
FROM station_days AS own
JOIN station_days AS past ON past.station_id = own.station_id AND past.service_date <= own.service_date
GROUP BY own.station_id, own.service_date, own.entries
