-- Valid lines of the first upload of each movies file.
WITH files AS (
    SELECT DISTINCT file_id, file_name, line_no, line FROM upload_lines WHERE starts_with(file_name, 'movies_')
), first AS (
    SELECT * FROM files WHERE file_id IN (SELECT min(file_id) FROM files GROUP BY file_name)
), body AS (
    SELECT file_id, file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM first
), m AS (
    SELECT *, regexp_matches(body, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$') AS ok,
           regexp_extract(body, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 1) AS f1,
           regexp_extract(body, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 2) AS f2,
           regexp_extract(body, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 3) AS f3
    FROM body
), v AS (
    SELECT *, trim(CASE WHEN starts_with(f1, '"') THEN replace(f1[2:-2], '""', '"') ELSE f1 END, ' ') AS id_text,
              CASE WHEN starts_with(f2, '"') THEN replace(f2[2:-2], '""', '"') ELSE f2 END AS title,
              CASE WHEN starts_with(f3, '"') THEN replace(f3[2:-2], '""', '"') ELSE f3 END AS genres
    FROM m
), valid AS (
    SELECT file_id, CAST(line_no AS INTEGER) AS line_no, CAST(id_text AS BIGINT) AS item_id, title,
           CASE WHEN genres = '' THEN NULL ELSE genres END AS genres
    FROM v
    WHERE line_no <> 1 AND body <> '' AND ok AND regexp_matches(id_text, '^[+-]?[0-9]+$')
      AND TRY_CAST(id_text AS BIGINT) IS NOT NULL AND title <> ''
)
SELECT * FROM valid
