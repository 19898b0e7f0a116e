-- uses: decumulate, first_differences, outlier_repairs
SELECT file_date, reading_count,
       reading_count - (SELECT count(*) FROM arriving WHERE file_date = f.file_date) AS unusable,
       (SELECT count(*) FROM earlier_states WHERE file_date = f.file_date) AS device_count,
       (SELECT count(*) FROM earlier_states WHERE file_date = f.file_date AND gap_days = 7) AS baselines,
       (SELECT count(*) FROM first_differences WHERE file_date = f.file_date) AS step_count,
       (SELECT count(*) FROM outlier_repairs WHERE file_date = f.file_date AND outcome = 'no_partner') AS no_partner,
       (SELECT count(*) FROM outlier_repairs WHERE file_date = f.file_date AND outcome = 'still_huge') AS still_huge,
       (SELECT count(*) FROM outlier_repairs WHERE file_date = f.file_date AND outcome = 'repaired') AS repaired,
       (SELECT count(*) FROM decumulate WHERE file_date = f.file_date) AS kept
FROM (SELECT file_date, count(*) AS reading_count FROM readings GROUP BY ALL) AS f
