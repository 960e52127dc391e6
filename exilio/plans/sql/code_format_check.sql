-- Code values that are not exactly three letters A to Z.
SELECT 'asylum_applications' AS table_name, 'country_of_asylum_iso' AS column_name, country_of_asylum_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM asylum_applications
WHERE country_of_asylum_iso IS NOT NULL AND NOT regexp_full_match(country_of_asylum_iso, '[A-Z]{3}') GROUP BY country_of_asylum_iso
UNION ALL
SELECT 'asylum_applications' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM asylum_applications
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'country_of_asylum_iso' AS column_name, country_of_asylum_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM asylum_decisions
WHERE country_of_asylum_iso IS NOT NULL AND NOT regexp_full_match(country_of_asylum_iso, '[A-Z]{3}') GROUP BY country_of_asylum_iso
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM asylum_decisions
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'displaced_population' AS table_name, 'country_of_asylum_iso' AS column_name, country_of_asylum_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM displaced_population
WHERE country_of_asylum_iso IS NOT NULL AND NOT regexp_full_match(country_of_asylum_iso, '[A-Z]{3}') GROUP BY country_of_asylum_iso
UNION ALL
SELECT 'displaced_population' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM displaced_population
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'idp_stocks' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM idp_stocks
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'idp_returns' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM idp_returns
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'refugee_returns' AS table_name, 'country_of_asylum_iso' AS column_name, country_of_asylum_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM refugee_returns
WHERE country_of_asylum_iso IS NOT NULL AND NOT regexp_full_match(country_of_asylum_iso, '[A-Z]{3}') GROUP BY country_of_asylum_iso
UNION ALL
SELECT 'refugee_returns' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM refugee_returns
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'naturalisations' AS table_name, 'country_of_asylum_iso' AS column_name, country_of_asylum_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM naturalisations
WHERE country_of_asylum_iso IS NOT NULL AND NOT regexp_full_match(country_of_asylum_iso, '[A-Z]{3}') GROUP BY country_of_asylum_iso
UNION ALL
SELECT 'naturalisations' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM naturalisations
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'resettlement_needs' AS table_name, 'country_of_asylum_iso' AS column_name, country_of_asylum_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_needs
WHERE country_of_asylum_iso IS NOT NULL AND NOT regexp_full_match(country_of_asylum_iso, '[A-Z]{3}') GROUP BY country_of_asylum_iso
UNION ALL
SELECT 'resettlement_needs' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_needs
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'country_of_asylum_iso' AS column_name, country_of_asylum_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_requests
WHERE country_of_asylum_iso IS NOT NULL AND NOT regexp_full_match(country_of_asylum_iso, '[A-Z]{3}') GROUP BY country_of_asylum_iso
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_requests
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'country_of_resettlement_iso' AS column_name, country_of_resettlement_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_requests
WHERE country_of_resettlement_iso IS NOT NULL AND NOT regexp_full_match(country_of_resettlement_iso, '[A-Z]{3}') GROUP BY country_of_resettlement_iso
UNION ALL
SELECT 'resettlement_submissions' AS table_name, 'country_of_resettlement_iso' AS column_name, country_of_resettlement_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_submissions
WHERE country_of_resettlement_iso IS NOT NULL AND NOT regexp_full_match(country_of_resettlement_iso, '[A-Z]{3}') GROUP BY country_of_resettlement_iso
UNION ALL
SELECT 'resettlement_submissions' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_submissions
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'country_of_asylum_iso' AS column_name, country_of_asylum_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_departures
WHERE country_of_asylum_iso IS NOT NULL AND NOT regexp_full_match(country_of_asylum_iso, '[A-Z]{3}') GROUP BY country_of_asylum_iso
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'country_of_origin_iso' AS column_name, country_of_origin_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_departures
WHERE country_of_origin_iso IS NOT NULL AND NOT regexp_full_match(country_of_origin_iso, '[A-Z]{3}') GROUP BY country_of_origin_iso
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'country_of_resettlement_iso' AS column_name, country_of_resettlement_iso AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_departures
WHERE country_of_resettlement_iso IS NOT NULL AND NOT regexp_full_match(country_of_resettlement_iso, '[A-Z]{3}') GROUP BY country_of_resettlement_iso
UNION ALL
SELECT 'country_indicators' AS table_name, 'country_code' AS column_name, country_code AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM country_indicators
WHERE country_code IS NOT NULL AND NOT regexp_full_match(country_code, '[A-Z]{3}') GROUP BY country_code
