-- Common raters per item pair against what independent choice would give.
WITH c AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
r AS (SELECT item_id, count(*) AS raters FROM c GROUP BY item_id),
u AS (SELECT count(DISTINCT user_id) AS n FROM c),
p AS (SELECT a.item_id AS item_1, b.item_id AS item_2, count(*) AS n_users FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2)
SELECT item_1, item_2, n_users, r1.raters AS raters_1, r2.raters AS raters_2,
       n_users::DOUBLE * (SELECT n FROM u) / (r1.raters::DOUBLE * r2.raters::DOUBLE) AS lift
FROM p JOIN r r1 ON r1.item_id = item_1 JOIN r r2 ON r2.item_id = item_2
