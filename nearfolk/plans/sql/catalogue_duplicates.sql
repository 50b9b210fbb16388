-- Ids listed more than once, with distinct exact titles.
SELECT item_id, count(*) AS n_rows, count(DISTINCT title) AS n_titles FROM movies GROUP BY item_id HAVING count(*) > 1
