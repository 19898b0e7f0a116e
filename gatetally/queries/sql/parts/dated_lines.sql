-- uses: weekly_lines AS folder_lines
-- The lines of weekly files, with their file's date.
SELECT *,
       try_strptime('20' || regexp_extract(file_name, '^turnstile_(\d{6})\.txt$', 1), '%Y%m%d')::DATE AS file_date,
       CASE WHEN file_date < '2014-10-18' THEN 'legacy' ELSE 'modern' END AS layout
FROM folder_lines
WHERE file_date IS NOT NULL
