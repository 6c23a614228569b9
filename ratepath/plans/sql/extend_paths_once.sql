-- Two-hop cycle-free paths out of N0.
WITH e AS (SELECT * FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL)
SELECT e2.dst AS node, e1.weight::BIGINT + e2.weight AS distance, ['N0', e1.dst, e2.dst] AS path
FROM e e1 JOIN e e2 ON e2.src = e1.dst
WHERE e1.src = 'N0' AND e1.dst <> 'N0' AND e2.dst <> 'N0' AND e2.dst <> e1.dst
