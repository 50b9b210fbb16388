-- Failing rating rows with the first failing reason.
SELECT * FROM (
    SELECT user_id, item_id, rating, rated_at, received_at,
           CASE WHEN item_id IS NULL THEN 'null_item' WHEN rating IS NULL THEN 'null_rating'
                WHEN isnan(rating) THEN 'nan_rating' WHEN rating < 0.5 OR rating > 5.0 THEN 'out_of_range' END AS reason
    FROM ratings) WHERE reason IS NOT NULL
