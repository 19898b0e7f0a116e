WITH spellings AS (
    SELECT ca, unit, scp, count(*) AS reading_count,
           min(file_date) AS first_file_date, max(file_date) AS last_file_date,
           [translate(trim(part, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            FOR part IN [ca, unit, scp]] AS folded
    FROM readings
    GROUP BY ca, unit, scp
)
SELECT ca, unit, scp, first(ca) OVER variants AS main_ca, first(unit) OVER variants AS main_unit,
       first(scp) OVER variants AS main_scp, reading_count, first_file_date, last_file_date
FROM spellings
WINDOW variants AS (PARTITION BY folded ORDER BY reading_count DESC, ca, unit, scp)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
