-- uses: parse_readings AS arriving, no_stations AS stored_stations, no_devices AS stored_devices, loaded_counts
SELECT * FROM loaded_counts
