-- Stocks and flows summed apart and joined on every key that any of them has.
WITH closing AS (SELECT country_of_asylum_iso, country_of_origin_iso, year, SUM(total) AS v FROM displaced_population WHERE year IS NOT NULL GROUP BY ALL),
opening AS (SELECT country_of_asylum_iso, country_of_origin_iso, year + 1 AS year, v FROM closing),
recognised AS (SELECT country_of_asylum_iso, country_of_origin_iso, year, SUM(dec_recognized) AS v FROM asylum_decisions WHERE year IS NOT NULL GROUP BY ALL),
returned AS (SELECT country_of_asylum_iso, country_of_origin_iso, year, SUM(total) AS v FROM refugee_returns WHERE year IS NOT NULL GROUP BY ALL),
naturalised AS (SELECT country_of_asylum_iso, country_of_origin_iso, year, SUM(total) AS v FROM naturalisations WHERE year IS NOT NULL GROUP BY ALL),
resettled AS (SELECT country_of_asylum_iso, country_of_origin_iso, year, SUM(total) AS v FROM resettlement_departures WHERE year IS NOT NULL GROUP BY ALL),
k AS (SELECT country_of_asylum_iso, country_of_origin_iso, year FROM closing UNION SELECT country_of_asylum_iso, country_of_origin_iso, year FROM opening UNION SELECT country_of_asylum_iso, country_of_origin_iso, year FROM recognised UNION SELECT country_of_asylum_iso, country_of_origin_iso, year FROM returned UNION SELECT country_of_asylum_iso, country_of_origin_iso, year FROM naturalised UNION SELECT country_of_asylum_iso, country_of_origin_iso, year FROM resettled)
SELECT CAST(k.year AS INTEGER) AS year, k.country_of_asylum_iso, k.country_of_origin_iso, CAST(opening.v AS BIGINT) AS opening,
       CAST(COALESCE(recognised.v, 0) AS BIGINT) AS recognised, CAST(COALESCE(returned.v, 0) AS BIGINT) AS returned, CAST(COALESCE(naturalised.v, 0) AS BIGINT) AS naturalised, CAST(COALESCE(resettled.v, 0) AS BIGINT) AS resettled, CAST(closing.v AS BIGINT) AS closing,
       CAST(closing.v - (opening.v + COALESCE(recognised.v, 0) - COALESCE(returned.v, 0) - COALESCE(naturalised.v, 0) - COALESCE(resettled.v, 0)) AS BIGINT) AS unexplained
FROM k
LEFT JOIN opening ON opening.year = k.year AND opening.country_of_asylum_iso IS NOT DISTINCT FROM k.country_of_asylum_iso AND opening.country_of_origin_iso IS NOT DISTINCT FROM k.country_of_origin_iso
LEFT JOIN closing ON closing.year = k.year AND closing.country_of_asylum_iso IS NOT DISTINCT FROM k.country_of_asylum_iso AND closing.country_of_origin_iso IS NOT DISTINCT FROM k.country_of_origin_iso
LEFT JOIN recognised ON recognised.year = k.year AND recognised.country_of_asylum_iso IS NOT DISTINCT FROM k.country_of_asylum_iso AND recognised.country_of_origin_iso IS NOT DISTINCT FROM k.country_of_origin_iso
LEFT JOIN returned ON returned.year = k.year AND returned.country_of_asylum_iso IS NOT DISTINCT FROM k.country_of_asylum_iso AND returned.country_of_origin_iso IS NOT DISTINCT FROM k.country_of_origin_iso
LEFT JOIN naturalised ON naturalised.year = k.year AND naturalised.country_of_asylum_iso IS NOT DISTINCT FROM k.country_of_asylum_iso AND naturalised.country_of_origin_iso IS NOT DISTINCT FROM k.country_of_origin_iso
LEFT JOIN resettled ON resettled.year = k.year AND resettled.country_of_asylum_iso IS NOT DISTINCT FROM k.country_of_asylum_iso AND resettled.country_of_origin_iso IS NOT DISTINCT FROM k.country_of_origin_iso
