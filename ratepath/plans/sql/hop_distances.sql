-- Least number of edges from N0 to each reachable node (breadth-first).
WITH RECURSIVE e0 AS (
  SELECT DISTINCT src, dst FROM edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND src <> dst),
bfs(node, h) USING KEY (node) AS (
  SELECT 'N0', 0
  UNION
  (SELECT c.node, c.h FROM (
     SELECT e0.dst AS node, min(bfs.h) + 1 AS h FROM bfs JOIN e0 ON bfs.node = e0.src GROUP BY e0.dst) c
   LEFT JOIN recurring.bfs cur ON cur.node = c.node
   WHERE cur.node IS NULL OR c.h < cur.h))
SELECT node, h::INTEGER AS hops FROM bfs WHERE node <> 'N0'
