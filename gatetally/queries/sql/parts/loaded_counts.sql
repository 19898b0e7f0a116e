-- uses: device_ids, decumulate
SELECT station_id, device_id, decumulate.* FROM decumulate JOIN device_ids USING (ca, unit, scp)
