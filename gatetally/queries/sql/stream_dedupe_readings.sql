-- uses: usable_readings
SELECT DISTINCT ca, unit, scp, ts, entry_counter, exit_counter FROM usable_readings
