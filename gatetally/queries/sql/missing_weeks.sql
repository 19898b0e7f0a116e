-- uses: page_links, landed_weeks
WITH days AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM (SELECT file_date FROM page_links UNION SELECT file_date FROM landed_weeks)
), saturdays AS (
    SELECT file_date, file_name IS NOT NULL AS landed, count(file_name) OVER (ORDER BY file_date) AS gap
    FROM days LEFT JOIN landed_weeks USING (file_date)
    WHERE isodow(file_date) = 6
)
SELECT file_date, file_date IN (SELECT file_date FROM page_links) AS published,
       file_date + 7 IN (SELECT file_date FROM landed_weeks) AS breaks_baseline,
       count(*) OVER (PARTITION BY gap)::INT AS gap_weeks
FROM saturdays
WHERE NOT landed
