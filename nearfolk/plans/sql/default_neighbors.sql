-- Up to 10 nearest other users sharing an item both rate above 0 (Euclidean).
SELECT user_id, neighbor_id, distance, n_common, rk FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 9), neighbor_id) AS rk
    FROM (
        SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_common,
               sqrt(sum((a.rating - b.rating) * (a.rating - b.rating))) AS distance
        FROM (SELECT * FROM cells WHERE rating > 0) a
        JOIN (SELECT * FROM cells WHERE rating > 0) b ON a.item_id = b.item_id AND a.user_id <> b.user_id
        GROUP BY a.user_id, b.user_id))
WHERE rk <= 10
