-- uses: page_links
SELECT page_id, href, file_name, file_date, file_url, count(*) AS occurrences
FROM page_links
GROUP BY ALL
