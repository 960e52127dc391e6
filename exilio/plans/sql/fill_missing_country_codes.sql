-- Names beside a missing code, and the code they have elsewhere if there is just one.
WITH pairs AS (
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM asylum_applications
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM asylum_applications
    UNION ALL
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM asylum_decisions
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM asylum_decisions
    UNION ALL
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM displaced_population
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM displaced_population
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM idp_stocks
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM idp_returns
    UNION ALL
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM refugee_returns
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM refugee_returns
    UNION ALL
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM naturalisations
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM naturalisations
    UNION ALL
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM resettlement_needs
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM resettlement_needs
    UNION ALL
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM resettlement_requests
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM resettlement_requests
    UNION ALL
    SELECT country_of_resettlement_iso AS code, country_of_resettlement AS name FROM resettlement_requests
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM resettlement_submissions
    UNION ALL
    SELECT country_of_resettlement_iso AS code, country_of_resettlement AS name FROM resettlement_submissions
    UNION ALL
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM resettlement_departures
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM resettlement_departures
    UNION ALL
    SELECT country_of_resettlement_iso AS code, country_of_resettlement AS name FROM resettlement_departures
    UNION ALL
    SELECT country_code AS code, country_name AS name FROM country_indicators
    UNION ALL
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM nowcasting
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM nowcasting
    UNION ALL
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name FROM palestine_refugees
    UNION ALL
    SELECT country_of_origin_iso AS code, country_of_origin AS name FROM palestine_refugees
), forms AS (
    SELECT code, LOWER(REGEXP_REPLACE(NFC_NORMALIZE(name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS form FROM pairs
)
SELECT form AS name, COUNT(*) FILTER (code IS NULL) AS cells, COUNT(DISTINCT code) AS codes,
       CASE WHEN COUNT(DISTINCT code) = 1 THEN MIN(code) END AS country_iso
FROM forms WHERE form <> '' GROUP BY form HAVING COUNT(*) FILTER (code IS NULL) > 0
