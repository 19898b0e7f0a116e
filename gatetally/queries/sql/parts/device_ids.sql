-- uses: device_upsert
SELECT station_id, device_id, ca, unit, scp FROM device_upsert JOIN station_upsert USING (station_id)
