-- The ten best-rated items of every category among those of 20 or more users.
WITH l AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 10
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                             ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) = 1),
m AS (SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating FROM l GROUP BY 1 HAVING count(*) >= 20),
c AS (SELECT DISTINCT item_id, title, unnest(categories) AS category FROM item_catalogue)
SELECT category, row_number() OVER w AS rank_no, item_id, title, n_users, mean_rating
FROM c JOIN m USING (item_id) WHERE category IS NOT NULL
WINDOW w AS (PARTITION BY category ORDER BY mean_rating DESC, n_users DESC, item_id)
QUALIFY row_number() OVER w <= 10
