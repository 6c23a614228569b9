-- Weakly connected components by keyed recursive min-label propagation.
WITH RECURSIVE e AS (
  SELECT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
nb AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
lab(node, label) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  (SELECT c.node, c.label FROM (
     SELECT nb.b AS node, min(lab.label) AS label FROM lab JOIN nb ON nb.a = lab.node GROUP BY nb.b) c
   JOIN recurring.lab cur ON cur.node = c.node
   WHERE c.label < cur.label))
SELECT node, label AS component, count(*) OVER (PARTITION BY label) AS component_size FROM lab
