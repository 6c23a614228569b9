-- The whole shortest-path job over the valid edge lines.
WITH RECURSIVE s AS (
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
, pe AS (SELECT f[1] AS src, f[2] AS dst, CAST(r3 AS BIGINT)::INTEGER AS weight FROM v WHERE reason IS NULL),
e0 AS (SELECT src, dst, min(weight) AS weight FROM pe WHERE src <> dst GROUP BY src, dst),
sp(node, d, h, p) USING KEY (node) AS (
  SELECT 'N0', 0::BIGINT, 0, ['N0']
  UNION
  (SELECT c.node, c.d, c.h, c.p FROM (
     SELECT e0.dst AS node, sp.d + e0.weight AS d, sp.h + 1 AS h, list_append(sp.p, e0.dst) AS p
     FROM sp JOIN e0 ON sp.node = e0.src) c
   LEFT JOIN recurring.sp cur ON cur.node = c.node
   WHERE cur.node IS NULL OR (c.d, c.h, c.p) < (cur.d, cur.h, cur.p)
   QUALIFY row_number() OVER (PARTITION BY c.node ORDER BY c.d, c.h, c.p) = 1)),
nodes AS (
  SELECT src AS node FROM pe
  UNION
  SELECT dst FROM pe)
SELECT nodes.node, coalesce(sp.d, -1) AS distance, coalesce(array_to_string(sp.p, '-'), '') AS path
FROM nodes LEFT JOIN sp ON sp.node = nodes.node
WHERE nodes.node <> 'N0'
