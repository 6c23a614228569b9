-- One-hop paths out of N0.
SELECT dst AS node, weight::BIGINT AS distance, [src, dst] AS path
FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND src = 'N0' AND dst <> 'N0'
