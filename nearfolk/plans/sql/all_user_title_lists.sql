-- Title lists of every prepared user.
WITH cells AS ({prepared_cells}), nb AS ({default_neighbors}),
sc AS (SELECT nb.user_id, c.item_id, avg(c.rating) AS score
       FROM nb JOIN cells c ON c.user_id = nb.neighbor_id GROUP BY nb.user_id, c.item_id),
unseen AS (SELECT * FROM sc WHERE NOT EXISTS (
    SELECT 1 FROM cells s WHERE s.user_id = sc.user_id AND s.item_id = sc.item_id)),
top AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
    FROM unseen) WHERE rank <= 5)
, titles AS (SELECT item_id, min(title) AS title FROM movies GROUP BY item_id),
recs AS (SELECT top.user_id, CAST(top.rank AS INTEGER) AS rank, top.item_id, top.score, titles.title
         FROM top LEFT JOIN titles USING (item_id))
SELECT t.user_id, coalesce((SELECT list(r.title ORDER BY r.rank) FROM recs r WHERE r.user_id = t.user_id), []::VARCHAR[]) AS titles
FROM (SELECT DISTINCT user_id FROM cells) t
