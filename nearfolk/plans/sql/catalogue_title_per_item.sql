-- Smallest title per catalogue id.
SELECT item_id, min(title) AS title FROM movies GROUP BY item_id
