-- Self-inclusive rater-mean scores minus score-equals-seen-id matches.
WITH cells AS ({prepared_cells}), pos AS (SELECT * FROM cells WHERE rating > 0),
d AS (SELECT a.user_id, b.user_id AS neighbor_id,
             sqrt(sum((a.rating - b.rating) * (a.rating - b.rating))) AS distance
      FROM pos a JOIN pos b ON a.item_id = b.item_id GROUP BY a.user_id, b.user_id),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 9), neighbor_id) AS rk FROM d) WHERE rk <= 10),
sc AS (SELECT nb.user_id, c.item_id, avg(c.rating) AS score
       FROM nb JOIN cells c ON c.user_id = nb.neighbor_id GROUP BY nb.user_id, c.item_id),
kept AS (SELECT * FROM sc WHERE NOT EXISTS (
    SELECT 1 FROM cells s WHERE s.user_id = sc.user_id AND CAST(s.item_id AS DOUBLE) = sc.score))
SELECT user_id, item_id, score FROM kept
