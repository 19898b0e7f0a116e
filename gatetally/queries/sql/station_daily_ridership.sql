-- uses: decumulate
SELECT ca, unit, epoch_ms(ts * 1000)::DATE AS service_date, sum(entries)::BIGINT AS entries,
       sum(exits)::BIGINT AS exits, count(*) AS count_rows, count(DISTINCT scp) AS device_count
FROM decumulate
GROUP BY ALL
