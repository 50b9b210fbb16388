-- Requested users without a prepared cell.
WITH cells AS ({prepared_cells})
SELECT DISTINCT user_id FROM rating_requests
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM cells)
