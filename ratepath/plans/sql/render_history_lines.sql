-- Each user's history line: user, a tab, then 'item,rating ' per row sorted by item id then rating.
SELECT user_id,
       user_id || chr(9) || string_agg(item_id || ',' || rating || ' ', '' ORDER BY item_id, rating) AS line
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id
