-- One-row audit of the preparation steps.
WITH r AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
ri AS (SELECT * FROM r WHERE item_id IN (SELECT item_id FROM r GROUP BY item_id HAVING count(*) > 10)),
ru AS (SELECT * FROM ri WHERE user_id IN (SELECT user_id FROM ri GROUP BY user_id HAVING count(*) > 10)),
cells AS ({prepared_cells})
SELECT (SELECT count(*) FROM ratings) AS raw_rows, (SELECT count(*) FROM r) AS rows_with_ids,
       (SELECT count(*) FROM ri) AS rows_after_items, (SELECT count(*) FROM ru) AS rows_after_users,
       (SELECT count(*) FROM cells) AS cells, (SELECT count(DISTINCT user_id) FROM cells) AS users,
       (SELECT count(DISTINCT item_id) FROM cells) AS items
