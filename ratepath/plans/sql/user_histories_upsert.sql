-- Histories over all rows, with the greatest loaded_at of each user.
SELECT user_id,
       list(struct_pack(item_id := item_id, rating := rating) ORDER BY item_id, rating) AS items,
       count(*)::INTEGER AS n_items, max(loaded_at) AS last_loaded_at
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id
