-- Exact median and 90th percentile per item: the smallest rating with at
-- least q of the item's rows at or below it.
WITH g AS (
  SELECT item_id, count(*) AS n, list_sort(list(rating)) AS v
  FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY item_id)
SELECT item_id, n AS n_ratings, v[ceil(0.5 * n)::BIGINT] AS median_rating, v[ceil(0.9 * n)::BIGINT] AS p90_rating
FROM g
