-- uses: usable_readings
-- Each reading as two rows, one per counter.
SELECT ca, unit, scp, ts, file_date, line_no, unnest(['entry', 'exit']) AS counter,
       unnest([entry_counter, exit_counter]) AS value, unnest([7000, 6000]) AS threshold
FROM usable_readings
