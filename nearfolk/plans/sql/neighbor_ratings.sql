-- Every cell of each user's chosen neighbours.
WITH cells AS ({prepared_cells}), nb AS ({default_neighbors})
SELECT nb.user_id, nb.neighbor_id, c.item_id, c.rating FROM nb JOIN cells c ON c.user_id = nb.neighbor_id
