-- Running total of naturalisations per host and origin pair.
WITH g AS (
    SELECT country_of_asylum_iso, country_of_origin_iso, year, SUM(COALESCE(total, 0)) AS total
    FROM naturalisations WHERE year IS NOT NULL GROUP BY 1, 2, 3
)
SELECT country_of_asylum_iso, country_of_origin_iso, year, CAST(total AS BIGINT) AS total,
       CAST(SUM(total) OVER (PARTITION BY country_of_asylum_iso, country_of_origin_iso ORDER BY year
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM g
