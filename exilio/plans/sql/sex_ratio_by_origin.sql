-- Women and girls per man and boy displaced abroad, per origin and year.
SELECT year, country_of_origin_iso, CAST(SUM(female_total) AS BIGINT) AS female, CAST(SUM(male_total) AS BIGINT) AS male,
       SUM(female_total) / NULLIF(CAST(SUM(male_total) AS DOUBLE), 0) AS ratio
FROM displaced_population WHERE female_total IS NOT NULL AND male_total IS NOT NULL
GROUP BY 1, 2
