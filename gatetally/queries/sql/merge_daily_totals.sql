-- uses: station_days
SELECT * FROM station_days
