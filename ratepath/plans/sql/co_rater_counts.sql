-- Distinct common users and co-rating entries per item pair.
WITH c AS (SELECT user_id, item_id, count(*) AS n FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id, item_id)
SELECT a.item_id AS item_1, b.item_id AS item_2, count(*) AS n_users, sum(a.n * b.n)::BIGINT AS n_entries
FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2
