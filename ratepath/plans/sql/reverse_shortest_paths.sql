-- Least route cost from every node to N0, fewest edges, then smallest next node.
WITH RECURSIVE e0 AS (
  SELECT src, dst, min(weight) AS weight FROM edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND src <> dst
  GROUP BY src, dst),
rp(node, d, h, nxt) USING KEY (node) AS (
  SELECT 'N0', 0::BIGINT, 0, NULL::VARCHAR
  UNION
  (SELECT c.node, c.d, c.h, c.nxt FROM (
     SELECT e0.src AS node, rp.d + e0.weight AS d, rp.h + 1 AS h, e0.dst AS nxt
     FROM rp JOIN e0 ON rp.node = e0.dst) c
   LEFT JOIN recurring.rp cur ON cur.node = c.node
   WHERE cur.node IS NULL OR (c.d, c.h, c.nxt) < (cur.d, cur.h, cur.nxt)
   QUALIFY row_number() OVER (PARTITION BY c.node ORDER BY c.d, c.h, c.nxt) = 1))
SELECT node, d AS distance, h::INTEGER AS hops, nxt AS next_node FROM rp WHERE node <> 'N0'
