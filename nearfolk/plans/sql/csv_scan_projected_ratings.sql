-- First three fields of each ratings upload line, later fields ignored.
WITH files AS (
    SELECT DISTINCT file_id, file_name, line_no, line FROM upload_lines WHERE starts_with(file_name, 'ratings_')
), first AS (
    SELECT * FROM files WHERE file_id IN (SELECT min(file_id) FROM files GROUP BY file_name)
), body AS (
    SELECT file_id, file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM first
), heads AS (
    SELECT file_id, len(string_split(body, ',')) AS header_n FROM body WHERE line_no = 1
), f AS (
    SELECT b.*, h.header_n, list_transform(string_split(b.body, ','), lambda x: trim(x, ' ')) AS fs
    FROM body b LEFT JOIN heads h USING (file_id)
)
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, CAST(fs[1] AS BIGINT) AS user_id, CAST(fs[2] AS BIGINT) AS item_id,
       CASE WHEN fs[3] IN ('', 'NaN') THEN NULL ELSE CAST(fs[3] AS DOUBLE) END AS rating
FROM f
WHERE line_no <> 1 AND body <> '' AND len(fs) >= 3 AND regexp_matches(fs[1], '^[+-]?[0-9]+$') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL
      AND regexp_matches(fs[2], '^[+-]?[0-9]+$') AND TRY_CAST(fs[2] AS BIGINT) IS NOT NULL
      AND (fs[3] = '' OR fs[3] = 'NaN' OR (regexp_matches(fs[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND isfinite(TRY_CAST(fs[3] AS DOUBLE))))
