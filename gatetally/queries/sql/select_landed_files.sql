-- uses: landed_weeks
SELECT *, file_date BETWEEN '2018-01-01' AND '2018-02-01' AS in_range,
       CASE WHEN in_range THEN count(*) FILTER (in_range) OVER (ORDER BY file_date) END::INT AS load_order
FROM landed_weeks
