-- Internally displaced plus displaced abroad per (year, origin code).
WITH u AS (
    SELECT year, country_of_origin_iso, total AS internal, NULL::BIGINT AS abroad FROM idp_stocks
    UNION ALL
    SELECT year, country_of_origin_iso, NULL::BIGINT, total FROM displaced_population
), g AS (
    SELECT year, country_of_origin_iso, SUM(internal) AS internal, SUM(abroad) AS abroad FROM u GROUP BY 1, 2
)
SELECT year, country_of_origin_iso, CAST(internal AS BIGINT) AS internal, CAST(abroad AS BIGINT) AS abroad,
       CAST(CASE WHEN internal IS NULL AND abroad IS NULL THEN NULL ELSE COALESCE(internal, 0) + COALESCE(abroad, 0) END AS BIGINT) AS total
FROM g
