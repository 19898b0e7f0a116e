-- uses: station_totals
WITH sheet AS (
    SELECT booth AS ca, remote AS unit, count(*) AS listed,
           count(DISTINCT (station_name, line_name, division, latitude, longitude)) AS editions
    FROM station_map
    WHERE booth IS NOT NULL AND remote IS NOT NULL
    GROUP BY ALL
)
SELECT ca, unit, station_id,
       CASE WHEN station_id IS NULL THEN 'unknown' WHEN listed IS NULL THEN 'unmapped'
            WHEN editions = 1 THEN 'mapped' ELSE 'conflicting' END AS status,
       coalesce(listed, 0) AS sheet_rows, coalesce(editions, 0) AS versions, coalesce(entries, 0) AS entries
FROM stations FULL JOIN sheet USING (ca, unit) LEFT JOIN station_totals USING (station_id)
