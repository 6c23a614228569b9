-- Items co-rated with item '0000001', with the common users' two ratings.
WITH r AS (SELECT user_id, item_id, rating FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
SELECT o.item_id AS other_item, count(DISTINCT g.user_id) AS n_users,
       list(struct_pack(user_id := g.user_id, rating_given := g.rating, rating_other := o.rating)
            ORDER BY g.user_id, g.rating, o.rating) AS co_ratings
FROM r g JOIN r o ON g.user_id = o.user_id AND g.item_id = '0000001' AND o.item_id <> '0000001'
GROUP BY 1
