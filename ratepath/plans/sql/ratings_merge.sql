-- Current rating per (user, item): greatest rated_at (missing oldest), then loaded_at, then rating.
SELECT user_id, item_id, rating, rated_at, loaded_at, n_versions FROM (
  SELECT user_id, item_id, rating, rated_at, loaded_at, count(*) OVER (PARTITION BY user_id, item_id) AS n_versions,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) AS rn
  FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
WHERE rn = 1
