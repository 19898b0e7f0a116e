-- uses: (resume_interrupted_load), (first_edition_devices), (reload_corrected_files), latest_sheet_rows
WITH stages AS (
    SELECT 'loaded' AS stage, * FROM resume_interrupted_load NATURAL JOIN first_edition_devices
    UNION ALL BY NAME
    SELECT 'updated' AS stage, * FROM reload_corrected_files LEFT JOIN latest_sheet_rows USING (ca, unit)
)
SELECT stage, station_id, ca, unit, station_name, count(*) AS device_count, count(state_file_date) AS state_rows,
       max(state_file_date) AS state_file_date, sum(count_rows)::BIGINT AS count_rows,
       sum(entries)::BIGINT AS entries, sum(exits)::BIGINT AS exits
FROM stages
GROUP BY ALL
