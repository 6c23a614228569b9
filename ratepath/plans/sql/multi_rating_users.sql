-- Histories with more than one entry.
SELECT user_id,
       list(struct_pack(item_id := item_id, rating := rating) ORDER BY item_id, rating) AS items,
       count(*)::INTEGER AS n_items
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id
HAVING count(*) > 1
