-- One edge per ordered node pair with its least weight, self-loops dropped.
SELECT src, dst, min(weight) AS weight, count(*) AS n_edges
FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND src <> dst GROUP BY src, dst
