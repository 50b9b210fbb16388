-- 10 nearest other co-raters by city-block distance.
WITH cells AS ({prepared_cells}), pos AS (SELECT * FROM cells WHERE rating > 0),
d AS (SELECT a.user_id, b.user_id AS neighbor_id, sum(abs(a.rating - b.rating)) AS distance
      FROM pos a JOIN pos b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY a.user_id, b.user_id)
SELECT user_id, CAST(rk AS INTEGER) AS rank, neighbor_id, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 9), neighbor_id) AS rk FROM d)
WHERE rk <= 10
