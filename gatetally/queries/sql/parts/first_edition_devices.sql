-- uses: parse_readings AS arriving, no_stations AS stored_stations, no_devices AS stored_devices, device_ids
SELECT * FROM device_ids
