-- Pairs rated with different usable values.
SELECT user_id, item_id, count(*) AS n_rows, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY user_id, item_id HAVING count(DISTINCT rating) >= 2
