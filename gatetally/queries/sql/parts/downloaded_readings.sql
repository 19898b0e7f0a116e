-- uses: january_readings, page_links
SELECT * FROM january_readings SEMI JOIN page_links USING (file_date)
