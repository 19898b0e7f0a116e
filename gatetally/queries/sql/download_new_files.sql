-- uses: page_links
WITH served AS (
    SELECT file_name, count(*) AS lines, sum(strlen(raw_line) + 1)::BIGINT AS bytes FROM weekly_lines GROUP BY ALL
)
SELECT DISTINCT file_name, file_date,
       CASE WHEN file_path IS NOT NULL THEN 'present' WHEN lines > 0 THEN 'fetched' ELSE 'unavailable' END AS status,
       CASE WHEN status = 'fetched' THEN lines END AS line_count,
       CASE WHEN status = 'fetched' THEN bytes END AS byte_count
FROM page_links
LEFT JOIN served USING (file_name)
LEFT JOIN landed_files ON file_path = file_name
WHERE file_date BETWEEN '2018-01-01' AND '2018-02-01'
