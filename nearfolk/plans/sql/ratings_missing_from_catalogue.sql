-- Rated ids absent from the catalogue.
SELECT item_id, count(*) AS n_rows FROM ratings
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
