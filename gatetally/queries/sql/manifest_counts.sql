-- uses: page_links
WITH links AS (SELECT *, file_date BETWEEN '2018-01-01' AND '2018-02-01' AS in_range FROM page_links)
SELECT page_id, count(href) AS links_found, count(*) FILTER (in_range) AS links_in_range,
       count(DISTINCT file_name) FILTER (in_range AND file_path IS NULL) AS files_new
FROM (SELECT DISTINCT page_id FROM index_pages)
LEFT JOIN links USING (page_id)
LEFT JOIN landed_files ON file_path = file_name
GROUP BY page_id
