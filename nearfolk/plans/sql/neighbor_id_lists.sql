-- Neighbour ids nearest first.
WITH cells AS ({prepared_cells}), nb AS ({default_neighbors})
SELECT user_id, list(neighbor_id ORDER BY rk) AS neighbor_ids FROM nb GROUP BY user_id
