-- uses: parsed_groups
SELECT file_date, line_no, slot, ca, unit, scp, ts, description, entry_counter, exit_counter
FROM parsed_groups
WHERE reason IS NULL
