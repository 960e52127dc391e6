-- Rows read from each landed table.
SELECT 'asylum_applications' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM asylum_applications
UNION ALL
SELECT 'asylum_decisions' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM asylum_decisions
UNION ALL
SELECT 'displaced_population' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM displaced_population
UNION ALL
SELECT 'idp_stocks' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM idp_stocks
UNION ALL
SELECT 'idp_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM idp_returns
UNION ALL
SELECT 'refugee_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM refugee_returns
UNION ALL
SELECT 'naturalisations' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM naturalisations
UNION ALL
SELECT 'resettlement_needs' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_needs
UNION ALL
SELECT 'resettlement_requests' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_requests
UNION ALL
SELECT 'resettlement_submissions' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_submissions
UNION ALL
SELECT 'resettlement_departures' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM resettlement_departures
UNION ALL
SELECT 'country_indicators' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM country_indicators
