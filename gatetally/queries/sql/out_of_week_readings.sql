-- uses: earlier_states
WITH dated AS (SELECT *, epoch_ms(ts * 1000)::DATE AS reading_date FROM arriving)
SELECT file_date, dated.line_no, ca, unit, scp, dated.ts, if(reading_date < file_date, 'late', 'future') AS kind,
       if(kind = 'late', file_date - 7 - reading_date, reading_date - (file_date - 1))::INT AS days_outside,
       coalesce(gap_days = 7 AND dated.ts <= earlier_states.ts, false) AS behind_baseline
FROM dated JOIN earlier_states USING (ca, unit, scp, file_date)
WHERE reading_date NOT BETWEEN file_date - 7 AND file_date - 1
