-- How many users each item is recommended to.
WITH cells AS ({prepared_cells}), nb AS ({default_neighbors}),
sc AS (SELECT nb.user_id, c.item_id, avg(c.rating) AS score
       FROM nb JOIN cells c ON c.user_id = nb.neighbor_id GROUP BY nb.user_id, c.item_id),
unseen AS (SELECT * FROM sc WHERE NOT EXISTS (
    SELECT 1 FROM cells s WHERE s.user_id = sc.user_id AND s.item_id = sc.item_id)),
top AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
    FROM unseen) WHERE rank <= 5)
SELECT item_id, count(*) AS n_users FROM top GROUP BY item_id
