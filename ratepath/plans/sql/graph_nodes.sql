-- Every node that starts or ends a usable edge.
SELECT src AS node FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
UNION
SELECT dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
