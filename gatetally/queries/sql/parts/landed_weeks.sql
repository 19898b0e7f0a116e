-- The weekly files directly inside the download folder.
SELECT file_path AS file_name,
       try_strptime('20' || regexp_extract(file_path, '^turnstile_(\d{6})\.txt$', 1), '%Y%m%d')::DATE AS file_date,
       size_bytes
FROM landed_files
WHERE file_date IS NOT NULL
