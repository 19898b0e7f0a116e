-- uses: counter_values
SELECT file_date, line_no, counter, ca, unit, scp, ts, lag(value) OVER in_order AS value_before, value AS value_after
FROM counter_values
WINDOW in_order AS (PARTITION BY ca, unit, scp, counter ORDER BY ts, file_date, line_no)
QUALIFY value >= 0 AND value < threshold AND value_before - value >= threshold
    AND coalesce(abs(lead(value) OVER in_order - value), 0) < threshold
