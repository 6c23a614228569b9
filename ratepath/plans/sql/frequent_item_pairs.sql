-- Co-ratings of the pairs with at least 20 distinct common users.
WITH r AS (SELECT user_id, item_id, rating FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
SELECT a.item_id AS item_1, b.item_id AS item_2, count(DISTINCT a.user_id) AS n_users,
       list(struct_pack(user_id := a.user_id, rating_1 := a.rating, rating_2 := b.rating)
            ORDER BY a.user_id, a.rating, b.rating) AS co_ratings
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2
HAVING count(DISTINCT a.user_id) >= 20
