-- Host and origin pairs whose naturalisation series skips years.
WITH g AS (
    SELECT country_of_asylum_iso, country_of_origin_iso, MIN(year) AS first_year, MAX(year) AS last_year,
           COUNT(DISTINCT year) AS years_present
    FROM naturalisations WHERE year IS NOT NULL GROUP BY 1, 2
)
SELECT country_of_asylum_iso, country_of_origin_iso, CAST(first_year AS INTEGER) AS first_year,
       CAST(last_year AS INTEGER) AS last_year, CAST(years_present AS INTEGER) AS years_present,
       CAST(last_year - first_year + 1 - years_present AS INTEGER) AS missing_years
FROM g WHERE years_present >= 2 AND last_year - first_year + 1 - years_present > 0
