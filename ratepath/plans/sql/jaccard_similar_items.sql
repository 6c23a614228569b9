-- Exact Jaccard similarity of rater sets, items with at least 20 raters, reported from 0.5.
WITH c AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
s AS (SELECT item_id, count(*) AS r FROM c GROUP BY item_id HAVING count(*) >= 20),
q AS (SELECT c.* FROM c JOIN s USING (item_id)),
p AS (SELECT a.item_id AS item_1, b.item_id AS item_2, count(*) AS common FROM q a JOIN q b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2)
SELECT item_1, item_2, (common / (s1.r + s2.r - common))::DOUBLE AS jaccard_est
FROM p JOIN s s1 ON s1.item_id = item_1 JOIN s s2 ON s2.item_id = item_2
WHERE common / (s1.r + s2.r - common) >= 0.5
