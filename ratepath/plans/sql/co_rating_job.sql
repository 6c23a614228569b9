-- The whole co-rating job: valid rating lines whose ids fit the text
-- formats, paired within each user.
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
, r AS (SELECT f[1] AS user_id, f[2] AS item_id, CAST(r3 AS BIGINT)::INTEGER AS rating FROM v
      WHERE reason IS NULL AND NOT regexp_matches(f[1], '[\t,]') AND NOT regexp_matches(f[2], '[ \t,]'))
SELECT a.item_id AS item_1, b.item_id AS item_2,
       list(struct_pack(user_id := a.user_id, rating_1 := a.rating, rating_2 := b.rating)
            ORDER BY a.user_id, a.rating, b.rating) AS co_ratings
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2
