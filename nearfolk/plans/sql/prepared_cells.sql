-- Support-filtered mean cells: items with more than 10 raw rows, then users with
-- more than 10 remaining rows; cell = mean of non-null, non-NaN ratings.
WITH r AS (
    SELECT user_id, item_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating
    FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
), ri AS (
    SELECT * FROM r WHERE item_id IN (SELECT item_id FROM r GROUP BY item_id HAVING count(*) > 10)
), ru AS (
    SELECT * FROM ri WHERE user_id IN (SELECT user_id FROM ri GROUP BY user_id HAVING count(*) > 10)
)
SELECT user_id, item_id, avg(rating) AS rating
FROM ru GROUP BY user_id, item_id HAVING count(rating) > 0
