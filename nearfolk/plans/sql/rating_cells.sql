-- Mean usable rating per (user, item), no support filter.
SELECT user_id, item_id, avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS rating
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id HAVING count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) > 0
