-- Per user: rows, distinct items, mean rating and rating-time span.
SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items, avg(rating)::DOUBLE AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id
