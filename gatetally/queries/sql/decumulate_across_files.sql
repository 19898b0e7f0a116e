-- uses: device_steps
SELECT file_date, line_no, ca, unit, scp, ts, description,
       if(entry_step < 7000, entry_step,
          abs(entry_step - lag(if(entry_step >= 7000, entry_step, NULL) IGNORE NULLS) OVER in_order)) AS entries,
       if(exit_step < 6000, exit_step,
          abs(exit_step - lag(if(exit_step >= 6000, exit_step, NULL) IGNORE NULLS) OVER in_order)) AS exits
FROM device_steps
WINDOW in_order AS (PARTITION BY ca, unit, scp ORDER BY place)
QUALIFY entries < 7000 AND exits < 6000
