-- Connected components of the undirected host-origin graph by transitive closure.
WITH RECURSIVE e AS (
    SELECT DISTINCT country_of_asylum_iso AS a, country_of_origin_iso AS b FROM asylum_applications
    WHERE country_of_asylum_iso IS NOT NULL AND country_of_origin_iso IS NOT NULL
      AND country_of_asylum_iso <> country_of_origin_iso AND applied > 0
), u AS (
    SELECT a AS src, b AS dst FROM e UNION SELECT b, a FROM e
), reach(node, other) AS (
    SELECT src, src FROM u
    UNION
    SELECT r.node, u.dst FROM reach r JOIN u ON r.other = u.src
)
SELECT node AS country_iso, MIN(other) AS component, CAST(COUNT(DISTINCT other) AS BIGINT) AS component_size
FROM reach GROUP BY node
