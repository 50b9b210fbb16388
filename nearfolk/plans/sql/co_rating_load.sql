-- Per movie: positive raters, pair rows in the co-rating join, split buckets at 2000 raters.
WITH cells AS ({prepared_cells})
SELECT item_id, count(*) AS raters, count(*) * count(*) AS pair_rows,
       CAST(greatest(1, ceil(count(*) / 2000)) AS INTEGER) AS buckets
FROM cells WHERE rating > 0 GROUP BY item_id
