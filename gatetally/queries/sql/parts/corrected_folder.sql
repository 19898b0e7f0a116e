-- The lines of all files, once second editions have replaced the first.
SELECT * FROM weekly_lines ANTI JOIN corrected_lines USING (file_name)
UNION ALL
SELECT * FROM corrected_lines
