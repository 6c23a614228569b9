-- Every valid history line of a user combined into one sorted history.
WITH s AS (
  SELECT file, "offset", line, strpos(line, chr(9)) AS tab FROM history_lines),
t AS (
  SELECT *, CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) END AS user_id,
         CASE WHEN tab > 0 THEN list_filter(string_split(substr(line, tab + 1), ' '), lambda x: x <> '') END AS tokens
  FROM s),
v AS (
  SELECT *,
    CASE WHEN tab = 0 THEN 'no_tab'
         WHEN NOT list_bool_and(list_transform(tokens, lambda x:
                strpos(x, ',') > 0
                AND regexp_full_match(substr(x, strpos(x, ',') + 1), '[+-]?0*[0-9]{1,10}')
                AND TRY_CAST(substr(x, strpos(x, ',') + 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647))
              THEN 'bad_entry' END AS reason
  FROM t)
, e AS (
  SELECT user_id, substr(x, 1, strpos(x, ',') - 1) AS item_id, CAST(substr(x, strpos(x, ',') + 1) AS BIGINT)::INTEGER AS rating
  FROM (SELECT user_id, unnest(tokens) AS x FROM v WHERE reason IS NULL)),
l AS (SELECT user_id, count(*) AS n_lines FROM v WHERE reason IS NULL GROUP BY user_id),
h AS (SELECT user_id, list(struct_pack(item_id := item_id, rating := rating) ORDER BY item_id, rating) AS items FROM e GROUP BY user_id)
SELECT l.user_id, coalesce(h.items, []) AS items, coalesce(len(h.items), 0)::INTEGER AS n_items, l.n_lines
FROM l LEFT JOIN h ON h.user_id = l.user_id
