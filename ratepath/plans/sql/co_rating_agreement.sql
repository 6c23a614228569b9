-- Agreement of common users' current ratings per item pair.
WITH l AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                             ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) = 1),
p AS (
  SELECT a.item_id AS item_1, b.item_id AS item_2, count(*) AS n_users,
         sum(a.rating::HUGEINT) AS s1, sum(b.rating::HUGEINT) AS s2, sum(a.rating::HUGEINT * b.rating) AS s12,
         sum(a.rating::HUGEINT * a.rating) AS s11, sum(b.rating::HUGEINT * b.rating) AS s22,
         sum(abs(a.rating - b.rating)) AS sad, count(*) FILTER (WHERE abs(a.rating - b.rating) <= 1) AS within1
  FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY 1, 2)
SELECT item_1, item_2, n_users, (sad / n_users)::DOUBLE AS mean_abs_diff, (within1 / n_users)::DOUBLE AS share_within_1 FROM p
