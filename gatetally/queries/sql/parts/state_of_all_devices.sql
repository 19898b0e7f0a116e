-- uses: device_ids
-- The stored state under the natural keys of stored and new devices.
SELECT * FROM previous_readings JOIN device_ids USING (device_id)
