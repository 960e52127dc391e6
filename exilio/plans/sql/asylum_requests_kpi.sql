-- Applications per (year, origin, host) with case flag and host rate per 100k.
WITH pop AS (
    SELECT country_code, 2000 AS year, yr2000 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2015 AS year, yr2015 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2016 AS year, yr2016 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2017 AS year, yr2017 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2018 AS year, yr2018 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2019 AS year, yr2019 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2020 AS year, yr2020 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2021 AS year, yr2021 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2022 AS year, yr2022 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2023 AS year, yr2023 AS population FROM country_indicators
    UNION ALL
    SELECT country_code, 2024 AS year, yr2024 AS population FROM country_indicators
),
g AS (
    SELECT year, country_of_origin, country_of_origin_iso, country_of_asylum, country_of_asylum_iso,
           CAST(SUM(applied) AS BIGINT) AS applied,
           COALESCE(BOOL_OR(app_pc = 'C'), FALSE) AS app_pc
    FROM asylum_applications
    GROUP BY year, country_of_origin, country_of_origin_iso, country_of_asylum, country_of_asylum_iso
)
SELECT g.year, g.country_of_origin, g.country_of_origin_iso, g.country_of_asylum, g.country_of_asylum_iso,
       g.applied, g.app_pc, CAST(p.population AS BIGINT) AS population,
       g.applied / NULLIF(p.population, 0) * 100000.0 AS applied_per_100k,
       concat_ws('_', g.year, g.country_of_origin_iso, g.country_of_asylum_iso) AS id
FROM g LEFT JOIN pop p ON g.year = p.year AND g.country_of_asylum_iso = p.country_code
