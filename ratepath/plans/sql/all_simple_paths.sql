-- Every cycle-free path from N0 in each network, of any length.
WITH RECURSIVE e AS (
  SELECT * FROM networks WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL),
p AS (
  SELECT network_id, dst AS node, weight::BIGINT AS distance, 1 AS hops, ['N0', dst] AS path
  FROM e WHERE src = 'N0' AND dst <> 'N0'
  UNION ALL
  SELECT p.network_id, e.dst, p.distance + e.weight, p.hops + 1, list_append(p.path, e.dst)
  FROM p JOIN e ON p.network_id = e.network_id AND p.node = e.src AND NOT list_contains(p.path, e.dst))
SELECT network_id, node, distance, hops, path FROM p
