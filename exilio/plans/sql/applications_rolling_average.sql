-- Three-year trailing mean of national applications per host.
WITH g AS (
    SELECT year, country_of_asylum_iso, SUM(applied) AS applied FROM asylum_applications
    WHERE year IS NOT NULL AND country_of_asylum_iso IS NOT NULL GROUP BY 1, 2
)
SELECT country_of_asylum_iso, year, CAST(applied AS BIGINT) AS applied,
       AVG(applied) OVER w AS avg_3y, CAST(COUNT(applied) OVER w AS INTEGER) AS years_used
FROM g
WINDOW w AS (PARTITION BY country_of_asylum_iso ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
