-- uses: downloaded_readings AS arriving, station_daily_ridership, latest_sheet_rows
SELECT ca, unit, service_date, station_name, line_name, division, latitude, longitude, entries, exits
FROM station_daily_ridership LEFT JOIN latest_sheet_rows USING (ca, unit)
