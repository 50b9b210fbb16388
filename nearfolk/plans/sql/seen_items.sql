-- Every prepared cell's ids.
SELECT user_id, item_id FROM ({prepared_cells})
