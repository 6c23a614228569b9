-- Per node: edges leaving, entering and looping.
WITH e AS (SELECT * FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL),
ends AS (SELECT src AS node, 1 AS o, 0 AS i, (src = dst)::INT AS s FROM e
         UNION ALL SELECT dst, 0, 1, 0 FROM e)
SELECT node, sum(o)::BIGINT AS out_edges, sum(i)::BIGINT AS in_edges, sum(s)::BIGINT AS self_loops
FROM ends GROUP BY node
