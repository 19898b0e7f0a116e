-- uses: parsed_groups
SELECT file_date, line_no, slot, reason, field_count, raw_line FROM parsed_groups WHERE reason IS NOT NULL
