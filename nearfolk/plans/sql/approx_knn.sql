-- 10 nearest other co-raters per user.
WITH cells AS ({prepared_cells}), nb AS ({default_neighbors})
SELECT user_id, CAST(rk AS INTEGER) AS rank, neighbor_id, distance, n_common FROM nb
