-- Nodes that start no edge, with their in-degree.
WITH e AS (SELECT * FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL)
SELECT dst AS node, count(*) AS in_edges FROM e
WHERE dst NOT IN (SELECT src FROM e)
GROUP BY dst
