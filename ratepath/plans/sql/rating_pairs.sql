-- Every two rows of one user on different items, smaller item first.
WITH r AS (SELECT user_id, item_id, rating FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
SELECT a.item_id AS item_1, b.item_id AS item_2, a.user_id, a.rating AS rating_1, b.rating AS rating_2
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
