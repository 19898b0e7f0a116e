-- uses: repaired_steps
SELECT ca, unit, scp, file_date, ts, description, entries, exits
FROM repaired_steps
WHERE entries < 7000 AND exits < 6000
