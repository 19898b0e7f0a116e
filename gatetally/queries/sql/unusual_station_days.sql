-- uses: station_days
WITH usual AS (
    SELECT *, median(entries) OVER (PARTITION BY station_id, isodow(service_date)) AS usual_entries FROM station_days
)
SELECT station_id, service_date, entries, usual_entries,
       median(abs(entries - usual_entries)) OVER peers AS usual_deviation,
       (entries - usual_entries) / usual_deviation AS score
FROM usual
WINDOW peers AS (PARTITION BY station_id, isodow(service_date))
QUALIFY count(*) OVER peers >= 5 AND usual_deviation > 0 AND abs(score) > 5
