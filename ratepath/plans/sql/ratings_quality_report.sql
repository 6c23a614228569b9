-- Counts of each kind of dirt in the ratings table.
WITH t AS (SELECT * FROM ratings),
rows AS (
  SELECT
    count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
    count(*) FILTER (WHERE item_id IS NULL) AS null_item_id,
    count(*) FILTER (WHERE rating IS NULL) AS null_rating,
    count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at,
    count(*) FILTER (WHERE rating IS NOT NULL AND (rating < 1 OR rating > 10)) AS rating_out_of_range,
    count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(rated_at) > 604800000000::BIGINT) AS late,
    count(*) FILTER (WHERE rated_at > loaded_at) AS future,
    count(*) FILTER (WHERE user_id LIKE ' %' OR user_id LIKE '% ' OR item_id LIKE ' %' OR item_id LIKE '% ') AS padded_id,
    count(*) FILTER (WHERE regexp_full_match(item_id, '[0-9]{1,6}')) AS short_item_id
  FROM t),
rep AS (SELECT coalesce(sum(c - 1), 0) AS exact_repeat FROM (
  SELECT count(*) AS c FROM t GROUP BY user_id, item_id, rating, rated_at, loaded_at)),
rer AS (SELECT count(*) AS rerated_pair FROM (
  SELECT 1 FROM t WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1))
SELECT issue, n::BIGINT AS n FROM (
  SELECT * FROM rows, rep, rer
) UNPIVOT (n FOR issue IN (null_user_id, null_item_id, null_rating, null_rated_at, rating_out_of_range,
                           exact_repeat, late, future, padded_id, short_item_id, rerated_pair))
