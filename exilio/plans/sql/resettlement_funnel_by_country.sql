-- Requested, submitted and departed persons per resettlement country and year, each summed alone.
WITH u AS (
    SELECT year, country_of_resettlement_iso, persons AS requested, NULL::BIGINT AS submitted, NULL::BIGINT AS departed FROM resettlement_requests
    UNION ALL SELECT year, country_of_resettlement_iso, NULL, total, NULL FROM resettlement_submissions
    UNION ALL SELECT year, country_of_resettlement_iso, NULL, NULL, total FROM resettlement_departures
), g AS (
    SELECT year, country_of_resettlement_iso, COALESCE(SUM(requested), 0) AS requested,
           COALESCE(SUM(submitted), 0) AS submitted, COALESCE(SUM(departed), 0) AS departed
    FROM u GROUP BY 1, 2
)
SELECT year, country_of_resettlement_iso, CAST(requested AS BIGINT) AS requested, CAST(submitted AS BIGINT) AS submitted,
       CAST(departed AS BIGINT) AS departed, departed / NULLIF(CAST(submitted AS DOUBLE), 0) AS realization
FROM g
