-- Per item: rows, distinct users, mean, least and greatest rating.
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating)::DOUBLE AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY item_id
