SELECT min(count_id) AS count_id, device_id, ts, description, entries, exits, file_date, count(*) - 1 AS copies_removed
FROM turnstile_counts
GROUP BY ALL
