-- uses: (first_edition_devices)
SELECT device_id, station_id, scp FROM first_edition_devices
