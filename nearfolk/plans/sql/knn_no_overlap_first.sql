-- 10 smallest distances per user where users sharing nothing are at -1.
WITH cells AS ({prepared_cells}), pos AS (SELECT * FROM cells WHERE rating > 0),
users AS (SELECT DISTINCT user_id FROM cells),
d AS (SELECT a.user_id, b.user_id AS neighbor_id,
             sqrt(sum((a.rating - b.rating) * (a.rating - b.rating))) AS distance
      FROM pos a JOIN pos b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY a.user_id, b.user_id),
allp AS (SELECT u.user_id, v.user_id AS neighbor_id, coalesce(d.distance, -1.0) AS distance
         FROM users u JOIN users v ON u.user_id <> v.user_id
         LEFT JOIN d ON d.user_id = u.user_id AND d.neighbor_id = v.user_id)
SELECT user_id, CAST(rk AS INTEGER) AS rank, neighbor_id, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 9), neighbor_id) AS rk FROM allp)
WHERE rk <= 10
