-- Fact rows per table and year whose country has no population figure that year.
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
known AS (SELECT DISTINCT country_code, year FROM pop_long WHERE country_code IS NOT NULL AND v IS NOT NULL),
facts AS (
    SELECT 'asylum_applications' AS table_name, year, country_of_asylum_iso AS code FROM asylum_applications
    UNION ALL SELECT 'idp_stocks', year, country_of_origin_iso FROM idp_stocks
    UNION ALL SELECT 'displaced_population', year, country_of_asylum_iso FROM displaced_population
)
SELECT f.table_name, f.year, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE k.country_code IS NULL) AS BIGINT) AS unmatched
FROM facts f LEFT JOIN known k ON f.code = k.country_code AND f.year = k.year
GROUP BY 1, 2
