-- uses: dated_lines, parsed_groups
SELECT file_date, layout, line_count,
       count(slot) FILTER (reason IS NULL) AS reading_count,
       count(*) FILTER (reason = 'bad_column_count') AS bad_column_count,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (reason = 'bad_counter') AS bad_counter,
       count(DISTINCT (ca, unit)) FILTER (slot >= 0 AND reason IS NULL) AS station_count,
       count(DISTINCT (ca, unit, scp)) FILTER (slot >= 0 AND reason IS NULL) AS device_count,
       min(ts) FILTER (reason IS NULL) AS first_ts,
       max(ts) FILTER (reason IS NULL) AS last_ts
FROM (SELECT file_date, layout, count(*) AS line_count FROM dated_lines GROUP BY ALL)
LEFT JOIN parsed_groups USING (file_date, layout)
GROUP BY ALL
