-- uses: dated_lines
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS line_index,
       file_date, layout, raw_line
FROM dated_lines
