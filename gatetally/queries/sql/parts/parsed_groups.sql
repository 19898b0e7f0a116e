-- uses: dated_lines
-- One row per group of five fields, or per line of the wrong width, with the reason if it is no reading.
WITH lines AS (
    SELECT *,
           regexp_replace(replace(raw_line, chr(0), ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS cleaned,
           string_split(cleaned, ',') AS f,
           len(f)::INT AS field_count,
           CASE layout WHEN 'modern' THEN field_count = 11 ELSE field_count % 5 = 3 END AS fits,
           CASE layout WHEN 'modern' THEN 6 ELSE 3 END AS leading_fields
    FROM dated_lines
    WHERE layout = 'legacy' OR line_no > 0
), slots AS (
    SELECT *, unnest(CASE WHEN fits THEN range((field_count - leading_fields) // 5) ELSE [-1] END)::INT AS slot
    FROM lines
), pieces AS (
    SELECT *, f[leading_fields + 5 * slot + 1 : leading_fields + 5 * slot + 5] AS g,
           regexp_extract(g[1], '^(\d\d?)-(\d\d?)-(\d\d) *$', ['m', 'd', 'y']) AS dashed,
           regexp_extract(g[1], '^(\d\d?)/(\d\d?)/(\d{4}) *$', ['m', 'd', 'y']) AS slashed,
           regexp_extract(g[2], '^ *(\d\d?):(\d\d?):(\d\d?)$', ['h', 'm', 's']) AS clock
    FROM slots
), typed AS (
    SELECT *,
           CASE WHEN dashed.y >= '69' THEN '19' || concat_ws('-', dashed.y, dashed.m, dashed.d)
                WHEN dashed.y <> '' THEN '20' || concat_ws('-', dashed.y, dashed.m, dashed.d)
                WHEN slashed.y > '0000' THEN concat_ws('-', slashed.y, slashed.m, slashed.d) END AS iso_date,
           try_cast(clock.h AS INT) AS h, try_cast(clock.m AS INT) AS m, try_cast(clock.s AS INT) AS s
    FROM pieces
)
SELECT file_date, line_no, slot, layout, field_count, raw_line,
       f[1] AS ca, f[2] AS unit, f[3] AS scp, f[4] AS station_name, f[5] AS line_name, f[6] AS division,
       CASE WHEN h < 24 AND m < 60 AND s < 60
            THEN epoch(try_cast(iso_date AS DATE))::BIGINT + 3600 * h + 60 * m + s END AS ts,
       g[3] AS description,
       try_cast(regexp_extract(g[4], '^[ \t]*([+-]?\d+)[ \t]*$', 1) AS BIGINT) AS entry_counter,
       try_cast(regexp_extract(g[5], '^[ \t]*([+-]?\d+)[ \t]*$', 1) AS BIGINT) AS exit_counter,
       CASE WHEN NOT fits THEN 'bad_column_count'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN entry_counter IS NULL OR exit_counter IS NULL THEN 'bad_counter' END AS reason
FROM typed
