-- Each code's most frequent name over all extracts, ties to the smallest.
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
), votes AS (
    SELECT code, name, COUNT(*) AS n FROM pairs WHERE code IS NOT NULL GROUP BY code, name
), best AS (
    SELECT code, name, n FROM votes WHERE name IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY code ORDER BY n DESC, name) = 1
)
SELECT b.code AS country_iso, b.name, COUNT(v.name) AS spellings, CAST(SUM(v.n) - ANY_VALUE(b.n) AS BIGINT) AS cells_changed
FROM best b JOIN votes v ON v.code = b.code GROUP BY b.code, b.name
