-- uses: page_links
SELECT file_name, file_date, min(file_url) AS file_url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM page_links
WHERE file_name NOT IN (SELECT file_path FROM landed_files)
GROUP BY ALL
