-- uses: station_upsert, devices AS stored_devices
SELECT *, false AS created FROM stored_devices
UNION ALL BY NAME
SELECT (SELECT coalesce(max(device_id), 0) FROM stored_devices)
           + row_number() OVER (ORDER BY min(file_date), ca, unit, scp) AS device_id,
       station_id, scp, true AS created
FROM arriving JOIN station_upsert USING (ca, unit) ANTI JOIN stored_devices USING (station_id, scp)
GROUP BY ca, unit, scp, station_id
