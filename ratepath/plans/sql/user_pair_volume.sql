-- Pair rows each user gives, from per-item row counts.
WITH c AS (SELECT user_id, item_id, count(*) AS n FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id, item_id),
u AS (SELECT user_id, sum(n)::BIGINT AS n_rows, count(*) AS n_items,
             ((sum(n) * sum(n) - sum(n * n)) / 2)::BIGINT AS n_pair_rows
      FROM c GROUP BY user_id)
SELECT user_id, n_rows, n_items, n_pair_rows,
       coalesce(n_pair_rows / nullif(sum(n_pair_rows) OVER (), 0), 0)::DOUBLE AS share
FROM u
