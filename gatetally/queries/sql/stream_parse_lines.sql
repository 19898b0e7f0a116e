-- uses: parsed_groups
SELECT file_date, coalesce(reason, 'reading') AS outcome, count(*) AS row_count,
       count(DISTINCT line_no) AS line_count, min(line_no) AS first_line_no
FROM parsed_groups
GROUP BY ALL
