-- Unordered pairs each in the other's 10 nearest.
WITH cells AS ({prepared_cells}), nb AS ({default_neighbors})
SELECT a.user_id AS user_a, a.neighbor_id AS user_b, a.distance
FROM nb a JOIN nb b ON a.user_id = b.neighbor_id AND a.neighbor_id = b.user_id
WHERE a.user_id < a.neighbor_id
