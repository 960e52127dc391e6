-- Naturalisations per 1,000 displaced people hosted, per (year, host code).
WITH u AS (
    SELECT year, country_of_asylum_iso, total AS naturalised, NULL::BIGINT AS hosted FROM naturalisations
    UNION ALL SELECT year, country_of_asylum_iso, NULL, total FROM displaced_population
)
SELECT year, country_of_asylum_iso, CAST(SUM(naturalised) AS BIGINT) AS naturalised, CAST(SUM(hosted) AS BIGINT) AS hosted,
       SUM(naturalised) / NULLIF(CAST(SUM(hosted) AS DOUBLE), 0) * 1000.0 AS per_1000_hosted
FROM u GROUP BY 1, 2
