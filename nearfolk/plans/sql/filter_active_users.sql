-- Raw rows after the item filter, of users with more than 10 of them.
WITH ri AS (
    SELECT user_id, item_id, rating, rated_at, received_at FROM ratings
    WHERE item_id IN (SELECT item_id FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 10)
)
SELECT * FROM ri WHERE user_id IN (SELECT user_id FROM ri GROUP BY user_id HAVING count(*) > 10)
