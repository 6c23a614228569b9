-- The 100 users with the most rows, ties by user id.
WITH u AS (SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY n_rows DESC, user_id))::INTEGER AS rank_no, user_id, n_rows, n_items
FROM u
QUALIFY rank_no <= 100
