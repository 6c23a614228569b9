-- Cheapest routes from N0 by keyed recursive relaxation: least cost, then
-- fewest edges, then smallest node sequence; parallel edges at their least weight.
WITH RECURSIVE e0 AS (
  SELECT src, dst, min(weight) AS weight FROM edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND src <> dst
  GROUP BY src, dst),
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
  SELECT src AS node FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
  UNION
  SELECT dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL)
SELECT node, d AS distance FROM sp WHERE node <> 'N0' AND d <= 100
