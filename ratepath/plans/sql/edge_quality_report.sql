-- Counts of each kind of dirt in the edge table.
WITH t AS (SELECT src, dst, weight FROM edges),
ok AS (SELECT * FROM t WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL),
rows AS (
  SELECT
    (SELECT count(*) FROM t WHERE src IS NULL OR dst IS NULL OR weight IS NULL) AS null_field,
    count(*) FILTER (WHERE src = dst) AS self_loop,
    count(*) FILTER (WHERE weight < 0) AS negative_weight,
    count(*) FILTER (WHERE weight = 0) AS zero_weight,
    count(*) FILTER (WHERE src LIKE ' %' OR src LIKE '% ' OR dst LIKE ' %' OR dst LIKE '% ') AS padded_id
  FROM ok),
rep AS (SELECT coalesce(sum(c - 1), 0) AS exact_repeat FROM (SELECT count(*) AS c FROM ok GROUP BY src, dst, weight)),
par AS (SELECT coalesce(sum(c - 1), 0) AS parallel FROM (SELECT count(*) AS c FROM ok WHERE src <> dst GROUP BY src, dst))
SELECT issue, n_rows::BIGINT AS n_rows FROM (SELECT * FROM rows, rep, par)
UNPIVOT (n_rows FOR issue IN (null_field, self_loop, exact_repeat, parallel, negative_weight, zero_weight, padded_id))
