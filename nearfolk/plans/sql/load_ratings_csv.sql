WITH first_uploads AS (
  SELECT min(file_id) AS file_id FROM upload_lines WHERE starts_with(file_name, 'ratings_') GROUP BY file_name
), lines AS (
  SELECT DISTINCT file_id, line_no, regexp_replace(line, '\r$', '') AS line
  FROM upload_lines SEMI JOIN first_uploads USING (file_id)
), headers AS (
  SELECT file_id, min(line_no) AS header_no,
    list_transform(string_split(ltrim(arg_min(line, line_no), chr(65279)), ','), lambda x: trim(x, ' ')) AS names
  FROM lines GROUP BY file_id
), fields AS (
  SELECT file_id, line, len(names) AS n_names,
    list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f,
    f[list_position(names, 'userId')] AS u, f[list_position(names, 'movieId')] AS i, f[list_position(names, 'rating')] AS r
  FROM lines JOIN headers USING (file_id) WHERE line_no > header_no AND line <> ''
), judged AS (
  SELECT *, coalesce(len(f) = n_names
    AND (u = '' OR (regexp_full_match(u, '[+-]?[0-9]+') AND try_cast(u AS BIGINT) IS NOT NULL))
    AND (i = '' OR (regexp_full_match(i, '[+-]?[0-9]+') AND try_cast(i AS BIGINT) IS NOT NULL))
    AND (r IN ('', 'NaN') OR regexp_full_match(r, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')), false) AS good
  FROM fields
)
SELECT file_id, CASE WHEN good THEN try_cast(u AS BIGINT) END AS user_id, CASE WHEN good THEN try_cast(i AS BIGINT) END AS item_id,
  CASE WHEN good AND r <> 'NaN' THEN try_cast(r AS DOUBLE) END AS rating, CASE WHEN NOT good THEN line END AS bad_line
FROM judged
UNION ALL
SELECT NULL, user_id, item_id, CASE WHEN NOT isnan(rating) THEN rating END, NULL FROM ratings
