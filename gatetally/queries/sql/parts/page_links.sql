-- One row per anchor that links a weekly file.
WITH pages AS (
    SELECT DISTINCT page_id, url, fetched_at,
           regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>', '', 'g') AS html
    FROM index_pages
), anchors AS (
    SELECT * EXCLUDE (html), unnest(regexp_extract_all(html, '(?i)<a\s(?:"[^"]*"|''[^'']*''|[^>])*>')) AS tag
    FROM pages
), links AS (
    SELECT * EXCLUDE (tag),
           trim(regexp_extract(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''') AS href,
           regexp_extract(href, '[^/]*$') AS file_name,
           try_strptime('20' || regexp_extract(file_name, '^turnstile_(\d{6})\.txt$', 1), '%Y%m%d')::DATE AS file_date,
           regexp_replace(url, '[^/]*$', '') || href AS file_url
    FROM anchors
)
SELECT * FROM links WHERE file_date IS NOT NULL
