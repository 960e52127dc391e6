-- Herfindahl index of each origin's displaced people across hosts.
WITH h AS (
    SELECT year, country_of_origin_iso, country_of_asylum_iso, SUM(total) AS host_total
    FROM displaced_population
    WHERE year IS NOT NULL AND country_of_origin_iso IS NOT NULL AND country_of_asylum_iso IS NOT NULL AND total IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT year, country_of_origin_iso, CAST(SUM(host_total) AS BIGINT) AS people,
       CAST(COUNT(*) FILTER (WHERE host_total > 0) AS BIGINT) AS hosts,
       SUM(CAST(host_total AS DOUBLE) * host_total) / NULLIF(CAST(SUM(host_total) AS DOUBLE) * SUM(host_total), 0) AS hhi
FROM h GROUP BY 1, 2
