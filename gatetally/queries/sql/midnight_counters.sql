-- uses: usable_readings
WITH moments AS (
    SELECT [ca, unit, scp] AS device, ts, entry_counter, exit_counter
    FROM usable_readings
    QUALIFY row_number() OVER (PARTITION BY ca, unit, scp, ts ORDER BY file_date DESC, line_no DESC) = 1
), midnights AS (
    SELECT DISTINCT device, (floor(ts / 86400)::BIGINT + unnest([0, 1])) * 86400 AS midnight FROM moments
), brackets AS (
    SELECT midnights.*, b, a, coalesce((midnight - b.ts) / nullif(a.ts - b.ts, 0), 0) AS progress
    FROM midnights
    ASOF JOIN moments AS b ON midnights.device = b.device AND midnight >= b.ts
    ASOF JOIN moments AS a ON midnights.device = a.device AND midnight <= a.ts
)
SELECT device[1] AS ca, device[2] AS unit, device[3] AS scp, epoch_ms(midnight * 1000)::DATE AS service_date,
       b.ts AS before_ts, a.ts AS after_ts,
       b.entry_counter + (a.entry_counter - b.entry_counter) * progress AS entry_estimate,
       b.exit_counter + (a.exit_counter - b.exit_counter) * progress AS exit_estimate
FROM brackets
WHERE a.ts - b.ts <= 86400 AND abs(a.entry_counter - b.entry_counter) < 7000
  AND abs(a.exit_counter - b.exit_counter) < 6000
