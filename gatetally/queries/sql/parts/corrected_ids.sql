-- uses: first_edition_stations AS stored_stations, first_edition_positions AS stored_devices, device_ids
SELECT * FROM device_ids
