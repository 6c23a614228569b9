-- Per node, cycle-free paths of at most three edges from N0 and their fewest edges.
WITH RECURSIVE e AS (SELECT * FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL),
route(node, hops, path) AS (
  SELECT dst, 1, [src, dst] FROM e WHERE src = 'N0' AND dst <> 'N0'
  UNION ALL
  SELECT e.dst, hops + 1, list_append(path, e.dst)
  FROM route JOIN e ON node = e.src
  WHERE NOT list_contains(path, e.dst) AND hops < 3)
SELECT node, count(*) AS n_paths, min(hops)::INTEGER AS min_hops FROM route GROUP BY node
