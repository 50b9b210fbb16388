-- Mean of the neighbours' cells per item over neighbours having one.
WITH cells AS ({prepared_cells}), nb AS ({default_neighbors})
SELECT nb.user_id, c.item_id, avg(c.rating) AS score, count(*) AS n_raters
FROM nb JOIN cells c ON c.user_id = nb.neighbor_id GROUP BY nb.user_id, c.item_id
