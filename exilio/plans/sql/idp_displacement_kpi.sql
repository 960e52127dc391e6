-- Every IDP stock row with its rate per 100k residents of the same country.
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
)
SELECT coalesce(CAST(i.year AS VARCHAR), '') || '_' || coalesce(i.country_of_origin_iso, '') AS id,
       i.year, i.country_of_origin, i.country_of_origin_iso, i.total,
       i.total / NULLIF(p.population, 0) * 100000.0 AS displacement_rate_per_100k
FROM idp_stocks i LEFT JOIN pop p ON i.year = p.year AND i.country_of_origin_iso = p.country_code
