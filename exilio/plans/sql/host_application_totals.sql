-- National applications per (year, host code) with the national rate per 100k.
WITH pop_long AS (
    SELECT country_code, 1990 AS year, yr1990 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2000 AS year, yr2000 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2015 AS year, yr2015 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2016 AS year, yr2016 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2017 AS year, yr2017 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2018 AS year, yr2018 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2019 AS year, yr2019 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2020 AS year, yr2020 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2021 AS year, yr2021 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2022 AS year, yr2022 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2023 AS year, yr2023 AS v FROM country_indicators
    UNION ALL
    SELECT country_code, 2024 AS year, yr2024 AS v FROM country_indicators
),
pop AS (
    SELECT country_code, year,
           CASE WHEN count(*) = count(v) AND min(v) = max(v) THEN min(v) END AS population
    FROM pop_long WHERE country_code IS NOT NULL GROUP BY country_code, year
),
g AS (SELECT year, country_of_asylum_iso, SUM(applied) AS applied FROM asylum_applications GROUP BY 1, 2)
SELECT g.year, g.country_of_asylum_iso, CAST(g.applied AS BIGINT) AS applied,
       CAST(p.population AS BIGINT) AS population,
       g.applied / NULLIF(p.population, 0) * 100000.0 AS applied_per_100k
FROM g LEFT JOIN pop p ON g.year = p.year AND g.country_of_asylum_iso = p.country_code
