-- On-time rows per item and UTC day of rated_at, with their mean rating.
SELECT item_id, CAST(rated_at AS DATE) AS day, count(*) AS n_ratings, avg(rating)::DOUBLE AS mean_rating
FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
  AND epoch_us(loaded_at) - epoch_us(rated_at) <= 604800000000::BIGINT
GROUP BY 1, 2
