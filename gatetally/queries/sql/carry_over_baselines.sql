-- uses: stored_state AS opening_state, earlier_states
SELECT ca, unit, scp, file_date, state_file_date, gap_days,
       CASE WHEN gap_days = 7 THEN 'carried' WHEN gap_days IS NULL THEN 'no_state' ELSE 'off_cadence' END AS status,
       CASE WHEN gap_days = 7 THEN ts END AS baseline_ts,
       CASE WHEN gap_days = 7 THEN entry_counter END AS baseline_entry,
       CASE WHEN gap_days = 7 THEN exit_counter END AS baseline_exit
FROM earlier_states
