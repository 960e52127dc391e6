-- Returned internally displaced people relative to the displaced stock, per country and year.
WITH u AS (
    SELECT year, country_of_origin_iso, total AS stock, NULL::BIGINT AS returned FROM idp_stocks
    UNION ALL SELECT year, country_of_origin_iso, NULL, total FROM idp_returns
)
SELECT year, country_of_origin_iso, CAST(SUM(stock) AS BIGINT) AS stock, CAST(SUM(returned) AS BIGINT) AS returned,
       SUM(returned) / NULLIF(CAST(SUM(stock) AS DOUBLE), 0) AS return_rate
FROM u GROUP BY 1, 2
