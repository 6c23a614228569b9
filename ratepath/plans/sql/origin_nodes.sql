-- Nodes with outgoing edges, their out-degree and distinct targets.
SELECT src AS node, count(*) AS out_edges, count(DISTINCT dst) AS n_targets
FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL GROUP BY src
