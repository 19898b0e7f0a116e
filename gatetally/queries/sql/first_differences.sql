-- uses: weekly_steps
SELECT file_date, is_baseline, line_no, ca, unit, scp, ts, elapsed_seconds,
       entry_step::DECIMAL(20, 0) AS entry_step, exit_step::DECIMAL(20, 0) AS exit_step
FROM weekly_steps
WHERE place > 1
