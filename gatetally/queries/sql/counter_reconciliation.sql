-- uses: weekly_steps, decumulate
WITH advances AS (
    SELECT ca, unit, scp, file_date,
           arg_max(entry_counter, place) - arg_min(entry_counter, place) AS entry_advance,
           arg_max(exit_counter, place) - arg_min(exit_counter, place) AS exit_advance
    FROM weekly_steps
    GROUP BY ALL
), totals AS (
    SELECT advances.*, coalesce(sum(entries), 0)::BIGINT AS entries, coalesce(sum(exits), 0)::BIGINT AS exits
    FROM advances LEFT JOIN decumulate USING (ca, unit, scp, file_date)
    GROUP BY ALL
)
SELECT *, entries = entry_advance AND exits = exit_advance AS balanced FROM totals
