-- uses: (first_edition_devices)
SELECT DISTINCT station_id, ca, unit FROM first_edition_devices
