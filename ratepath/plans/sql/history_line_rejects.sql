-- History lines the reader rejects, with the reason.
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
SELECT file, "offset", line, reason FROM v WHERE reason IS NOT NULL
