-- Default recommendations: 10 nearest other co-raters by Euclidean distance over
-- items both rate above 0, unseen items scored by the neighbours' mean cell,
-- top 5 with ties at 9 decimals to the lower id, smallest catalogue title.
WITH cells AS (
    {prepared_cells}
), pos AS (
    SELECT * FROM cells WHERE rating > 0
), dist AS (
    SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_common,
           sqrt(sum((a.rating - b.rating) * (a.rating - b.rating))) AS distance
    FROM pos a JOIN pos b ON a.item_id = b.item_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id
), nb AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 9), neighbor_id) AS rk
        FROM dist) WHERE rk <= 10
), sc AS (
    SELECT nb.user_id, c.item_id, avg(c.rating) AS score
    FROM nb JOIN cells c ON c.user_id = nb.neighbor_id
    GROUP BY nb.user_id, c.item_id
), unseen AS (
    SELECT * FROM sc
    WHERE NOT EXISTS (SELECT 1 FROM cells s WHERE s.user_id = sc.user_id AND s.item_id = sc.item_id)
), top AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
        FROM unseen) WHERE rank <= 5
), titles AS (
    SELECT item_id, min(title) AS title FROM movies GROUP BY item_id
)
SELECT top.user_id, CAST(top.rank AS INTEGER) AS rank, top.item_id, top.score, titles.title
FROM top LEFT JOIN titles USING (item_id)
