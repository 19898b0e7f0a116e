-- uses: weekly_steps
SELECT *,
       if(entry_step < 7000, entry_step,
          abs(entry_step - lag(if(entry_step >= 7000, entry_step, NULL) IGNORE NULLS) OVER in_order)) AS entries,
       if(exit_step < 6000, exit_step,
          abs(exit_step - lag(if(exit_step >= 6000, exit_step, NULL) IGNORE NULLS) OVER in_order)) AS exits
FROM weekly_steps
WHERE place > 1
WINDOW in_order AS (PARTITION BY ca, unit, scp, file_date ORDER BY place)
