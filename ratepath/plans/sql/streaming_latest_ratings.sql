-- Current rating per (user, item) over all rows, as the streamed table must equal.
SELECT user_id, item_id, rating, rated_at, loaded_at FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) = 1
