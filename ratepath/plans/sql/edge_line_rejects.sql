-- Edge lines the reader rejects, with the reason.
WITH s AS (
  SELECT file, "offset", line, string_split(line, ',') AS raw FROM edge_lines),
f AS (
  SELECT *, CASE WHEN NOT contains(line, ',') THEN [line]
                 ELSE raw[1:len(raw) - coalesce(list_position(list_transform(list_reverse(raw), lambda x: x <> ''), true) - 1, len(raw))]
            END AS f
  FROM s),
v AS (
  SELECT *, regexp_replace(f[3], '^ +| +$', '', 'g') AS r3,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(regexp_replace(f[3], '^ +| +$', '', 'g'), '[+-]?0*[0-9]{1,10}')
                   OR TRY_CAST(regexp_replace(f[3], '^ +| +$', '', 'g') AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647
                THEN 'bad_weight' END AS reason
  FROM f)
SELECT file, "offset", line, reason FROM v WHERE reason IS NOT NULL
