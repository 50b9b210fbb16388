-- Per uploaded file: kind, re-upload flag and line counts by outcome.
WITH d AS (
    SELECT DISTINCT file_id, file_name, line_no, line FROM upload_lines
), b AS (
    SELECT *, regexp_replace(line, '\r$', '') AS body FROM d
), heads AS (
    SELECT file_id, len(string_split(body, ',')) AS header_n FROM b WHERE line_no = 1
), rf AS (
    SELECT b.*, h.header_n, list_transform(string_split(b.body, ','), lambda x: trim(x, ' ')) AS fs
    FROM b LEFT JOIN heads h USING (file_id) WHERE starts_with(file_name, 'ratings_')
), rv AS (
    SELECT file_id, file_name, line_no, body,
           coalesce(line_no <> 1 AND body <> '' AND len(fs) = header_n AND len(fs) >= 4
             AND regexp_matches(fs[1], '^[+-]?[0-9]+$') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL
             AND regexp_matches(fs[2], '^[+-]?[0-9]+$') AND TRY_CAST(fs[2] AS BIGINT) IS NOT NULL
             AND (fs[3] = '' OR fs[3] = 'NaN' OR (regexp_matches(fs[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND isfinite(TRY_CAST(fs[3] AS DOUBLE))))
             AND regexp_matches(fs[4], '^[+-]?[0-9]+$') AND TRY_CAST(fs[4] AS BIGINT) IS NOT NULL, FALSE) AS valid
    FROM rf
), mf AS (
    SELECT *, regexp_matches(body, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$') AS ok,
           regexp_extract(body, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 1) AS f1,
           regexp_extract(body, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 2) AS f2
    FROM b WHERE starts_with(file_name, 'movies_')
), mv AS (
    SELECT file_id, file_name, line_no, body,
           coalesce(line_no <> 1 AND body <> '' AND ok
             AND regexp_matches(trim(CASE WHEN starts_with(f1, '"') THEN replace(f1[2:-2], '""', '"') ELSE f1 END, ' '), '^[+-]?[0-9]+$')
             AND TRY_CAST(trim(CASE WHEN starts_with(f1, '"') THEN replace(f1[2:-2], '""', '"') ELSE f1 END, ' ') AS BIGINT) IS NOT NULL
             AND (CASE WHEN starts_with(f2, '"') THEN replace(f2[2:-2], '""', '"') ELSE f2 END) <> '', FALSE) AS valid
    FROM mf
), allv AS (SELECT * FROM rv UNION ALL SELECT * FROM mv),
firsts AS (SELECT file_name, min(file_id) AS first_id FROM upload_lines GROUP BY file_name)
SELECT a.file_id, a.file_name,
       CASE WHEN starts_with(a.file_name, 'ratings_') THEN 'ratings' ELSE 'movies' END AS kind,
       a.file_id > f.first_id AS reupload,
       count(*) AS lines, count(*) FILTER (WHERE body = '') AS blank, count(*) FILTER (WHERE valid) AS valid,
       count(*) - 1 - count(*) FILTER (WHERE body = '') - count(*) FILTER (WHERE valid) AS invalid
FROM allv a JOIN firsts f USING (file_name)
GROUP BY a.file_id, a.file_name, f.first_id
