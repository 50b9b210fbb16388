-- Positive items re-ranked by the zero-filled mean of 10 other users, strangers first.
WITH cells AS ({prepared_cells}), pos AS (SELECT * FROM cells WHERE rating > 0),
users AS (SELECT DISTINCT user_id FROM cells),
d AS (SELECT a.user_id, b.user_id AS neighbor_id,
             sqrt(sum((a.rating - b.rating) * (a.rating - b.rating))) AS distance
      FROM pos a JOIN pos b ON a.item_id = b.item_id GROUP BY a.user_id, b.user_id),
allp AS (SELECT u.user_id, v.user_id AS neighbor_id, coalesce(d.distance, -1.0) AS distance
         FROM users u JOIN users v ON u.user_id <> v.user_id
         LEFT JOIN d ON d.user_id = u.user_id AND d.neighbor_id = v.user_id),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 9), neighbor_id) AS rk FROM allp) WHERE rk <= 10),
nn AS (SELECT user_id, count(*) AS n FROM nb GROUP BY user_id),
cand AS (SELECT user_id, item_id FROM cells WHERE rating > 0),
sc AS (SELECT cand.user_id, cand.item_id,
              coalesce((SELECT sum(c.rating) FROM nb JOIN cells c ON c.user_id = nb.neighbor_id
                        WHERE nb.user_id = cand.user_id AND c.item_id = cand.item_id), 0) / nn.n AS score
       FROM cand JOIN nn USING (user_id))
, top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rk FROM sc) WHERE rk <= 5)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY item_id, m.title) AS INTEGER) AS position,
       item_id, score, m.title
FROM top JOIN movies m USING (item_id)
