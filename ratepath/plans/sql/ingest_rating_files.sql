-- Rating files loaded into a typed table with the fourth field as epoch seconds.
WITH s AS (
  SELECT file, "offset", line, string_split(line, '::') AS raw FROM rating_lines),
f AS (
  SELECT *, CASE WHEN NOT contains(line, '::') THEN [line]
                 ELSE raw[1:len(raw) - coalesce(list_position(list_transform(list_reverse(raw), lambda x: x <> ''), true) - 1, len(raw))]
            END AS f
  FROM s),
v AS (
  SELECT *, regexp_replace(f[3], '^ +| +$', '', 'g') AS r3,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(regexp_replace(f[3], '^ +| +$', '', 'g'), '[+-]?0*[0-9]{1,10}')
                   OR TRY_CAST(regexp_replace(f[3], '^ +| +$', '', 'g') AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647
                THEN 'bad_rating' END AS reason
  FROM f)
SELECT file, "offset", f[1] AS user_id, f[2] AS item_id, CAST(r3 AS BIGINT)::INTEGER AS rating,
       CASE WHEN regexp_full_match(regexp_replace(f[4], '^ +| +$', '', 'g'), '[+-]?[0-9]{1,12}')
            THEN make_timestamp(CAST(regexp_replace(f[4], '^ +| +$', '', 'g') AS BIGINT) * 1000000) END AS rated_at
FROM v WHERE reason IS NULL
