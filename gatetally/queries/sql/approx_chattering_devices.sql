SELECT file_date, ca, unit, scp, sum(count(*)) OVER (PARTITION BY file_date)::BIGINT AS file_rows,
       count(*) AS estimated_rows
FROM readings
GROUP BY file_date, ca, unit, scp
QUALIFY estimated_rows >= 0.02 * file_rows
