-- Long sex and age profile of people displaced abroad per origin and year.
WITH long AS (
    SELECT year, country_of_origin_iso, 'female' AS sex, '0-4' AS band, female_0_4 AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'female' AS sex, '5-11' AS band, female_5_11 AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'female' AS sex, '12-17' AS band, female_12_17 AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'female' AS sex, '18-59' AS band, female_18_59 AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'female' AS sex, '60+' AS band, female_60_plus AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'female' AS sex, 'other' AS band, female_other AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'male' AS sex, '0-4' AS band, male_0_4 AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'male' AS sex, '5-11' AS band, male_5_11 AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'male' AS sex, '12-17' AS band, male_12_17 AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'male' AS sex, '18-59' AS band, male_18_59 AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'male' AS sex, '60+' AS band, male_60_plus AS v FROM displaced_population
    UNION ALL
    SELECT year, country_of_origin_iso, 'male' AS sex, 'other' AS band, male_other AS v FROM displaced_population
)
SELECT year, country_of_origin_iso, sex, band, CAST(SUM(v) AS BIGINT) AS people
FROM long GROUP BY 1, 2, 3, 4
