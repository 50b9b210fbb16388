-- 10 nearest other co-raters of each requested user.
WITH cells AS ({prepared_cells}), nb AS ({default_neighbors})
SELECT user_id, CAST(rk AS INTEGER) AS rank, neighbor_id, distance FROM nb
WHERE user_id IN (SELECT user_id FROM rating_requests WHERE user_id IS NOT NULL)
