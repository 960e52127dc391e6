-- Ten countries with the most internally displaced people per 100k residents, per year.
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
g AS (SELECT year, country_of_origin_iso, SUM(total) AS total FROM idp_stocks
      WHERE year IS NOT NULL AND country_of_origin_iso IS NOT NULL GROUP BY 1, 2),
rated AS (SELECT g.year, g.country_of_origin_iso, g.total,
                 g.total / NULLIF(p.population, 0) * 100000.0 AS rate_per_100k
          FROM g LEFT JOIN pop p ON g.year = p.year AND g.country_of_origin_iso = p.country_code),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY rate_per_100k DESC, country_of_origin_iso ASC) AS rank
      FROM rated WHERE rate_per_100k IS NOT NULL)
SELECT year, CAST(rank AS INTEGER) AS rank, country_of_origin_iso, CAST(total AS BIGINT) AS total, rate_per_100k
FROM r WHERE rank <= 10
