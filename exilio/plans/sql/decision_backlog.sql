-- Applications minus decisions per (year, host, origin); NULL key parts match.
WITH u AS (
    SELECT year, country_of_asylum_iso, country_of_origin_iso, COALESCE(applied, 0) AS applied, 0 AS decided FROM asylum_applications
    UNION ALL
    SELECT year, country_of_asylum_iso, country_of_origin_iso, 0, COALESCE(dec_total, 0) FROM asylum_decisions
)
SELECT year, country_of_asylum_iso, country_of_origin_iso,
       CAST(SUM(applied) AS BIGINT) AS applied, CAST(SUM(decided) AS BIGINT) AS decided,
       CAST(SUM(applied) - SUM(decided) AS BIGINT) AS backlog
FROM u GROUP BY 1, 2, 3
