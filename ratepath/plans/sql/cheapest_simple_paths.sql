-- Per node, the cheapest cycle-free path of at most three edges from N0.
WITH RECURSIVE e AS (SELECT * FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL),
route(node, distance, hops, path) AS (
  SELECT dst, weight::BIGINT, 1, [src, dst] FROM e WHERE src = 'N0' AND dst <> 'N0'
  UNION ALL
  SELECT e.dst, distance + e.weight, hops + 1, list_append(path, e.dst)
  FROM route JOIN e ON node = e.src
  WHERE NOT list_contains(path, e.dst) AND hops < 3)
SELECT node, distance, hops, path FROM route
QUALIFY row_number() OVER (PARTITION BY node ORDER BY distance, hops, path) = 1
