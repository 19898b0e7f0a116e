-- uses: repaired_steps
SELECT file_date, is_baseline, line_no, ca, unit, scp, ts, entry_step, exit_step, entries, exits,
       CASE WHEN entries IS NULL OR exits IS NULL THEN 'no_partner'
            WHEN entries >= 7000 OR exits >= 6000 THEN 'still_huge'
            ELSE 'repaired' END AS outcome
FROM repaired_steps
WHERE entry_step >= 7000 OR exit_step >= 6000
