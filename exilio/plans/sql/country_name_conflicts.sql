-- Codes that appear under two or more exact spellings.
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
    SELECT country_code, country_name FROM country_indicators
)
SELECT code AS country_iso, list(DISTINCT name ORDER BY name) AS names, CAST(COUNT(DISTINCT name) AS INTEGER) AS name_count
FROM pairs WHERE code IS NOT NULL AND name IS NOT NULL
GROUP BY code HAVING COUNT(DISTINCT name) >= 2
