-- Co-ratings over each user's current rating per item.
WITH l AS (
  SELECT user_id, item_id, rating FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                             ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) = 1)
SELECT a.item_id AS item_1, b.item_id AS item_2, count(*) AS n_users,
       list(struct_pack(user_id := a.user_id, rating_1 := a.rating, rating_2 := b.rating) ORDER BY a.user_id) AS co_ratings
FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2
