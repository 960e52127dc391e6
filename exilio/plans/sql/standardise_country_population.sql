-- Long population lookup: one row per country_indicators row and kept year.
SELECT country_code, country_name, 2026011509 AS intake_date, 2000 AS year, CAST(yr2000 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2015 AS year, CAST(yr2015 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2016 AS year, CAST(yr2016 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2017 AS year, CAST(yr2017 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2018 AS year, CAST(yr2018 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2019 AS year, CAST(yr2019 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2020 AS year, CAST(yr2020 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2021 AS year, CAST(yr2021 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2022 AS year, CAST(yr2022 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2023 AS year, CAST(yr2023 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
UNION ALL
SELECT country_code, country_name, 2026011509 AS intake_date, 2024 AS year, CAST(yr2024 AS BIGINT) AS population, DATE '2026-01-15' AS by_date FROM country_indicators
