-- Each user's rows among popular items, and whether the count passes.
WITH ri AS (
    SELECT * FROM ratings
    WHERE item_id IN (SELECT item_id FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 10)
)
SELECT user_id, count(*) AS n, count(*) > 10 AS kept FROM ri GROUP BY user_id
