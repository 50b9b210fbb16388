-- Raw rows of items with more than 10 rows.
SELECT user_id, item_id, rating, rated_at, received_at FROM ratings
WHERE item_id IN (SELECT item_id FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 10)
