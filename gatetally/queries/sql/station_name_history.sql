-- uses: parsed_groups
WITH labels AS (
    SELECT ca, unit, file_date, station_name, line_name, division
    FROM parsed_groups
    WHERE layout = 'modern' AND reason IS NULL
    GROUP BY ca, unit, file_date, station_name, line_name, division
    QUALIFY row_number() OVER (PARTITION BY ca, unit, file_date ORDER BY count(*) DESC, max(line_no) DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY ca, unit ORDER BY file_date)
            - row_number() OVER (PARTITION BY ca, unit, station_name, line_name, division ORDER BY file_date) AS run
    FROM labels
)
SELECT ca, unit, min(file_date) AS valid_from,
       lead(min(file_date)) OVER (PARTITION BY ca, unit ORDER BY min(file_date)) AS valid_to,
       station_name, line_name, division, count(*) AS file_count
FROM runs
GROUP BY ca, unit, station_name, line_name, division, run
