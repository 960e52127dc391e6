-- Year-on-year relative change of national applications per host.
WITH g AS (
    SELECT year, country_of_asylum_iso, SUM(applied) AS applied FROM asylum_applications
    WHERE year IS NOT NULL AND country_of_asylum_iso IS NOT NULL GROUP BY 1, 2
)
SELECT country_of_asylum_iso, year, CAST(applied AS BIGINT) AS applied, CAST(prev AS BIGINT) AS previous_applied,
       (applied - prev) / NULLIF(CAST(prev AS DOUBLE), 0) AS change
FROM (SELECT *, LAG(applied) OVER (PARTITION BY country_of_asylum_iso ORDER BY year) AS prev FROM g)
