-- Rows, distinct rows (NULLs equal) and repeats per extract.
SELECT 'asylum_applications' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM asylum_applications)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM asylum_applications)) AS BIGINT) AS repeated
FROM asylum_applications
UNION ALL
SELECT 'asylum_decisions' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM asylum_decisions)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM asylum_decisions)) AS BIGINT) AS repeated
FROM asylum_decisions
UNION ALL
SELECT 'displaced_population' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM displaced_population)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM displaced_population)) AS BIGINT) AS repeated
FROM displaced_population
UNION ALL
SELECT 'idp_stocks' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM idp_stocks)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM idp_stocks)) AS BIGINT) AS repeated
FROM idp_stocks
UNION ALL
SELECT 'idp_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM idp_returns)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM idp_returns)) AS BIGINT) AS repeated
FROM idp_returns
UNION ALL
SELECT 'refugee_returns' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM refugee_returns)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM refugee_returns)) AS BIGINT) AS repeated
FROM refugee_returns
UNION ALL
SELECT 'naturalisations' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM naturalisations)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM naturalisations)) AS BIGINT) AS repeated
FROM naturalisations
UNION ALL
SELECT 'resettlement_needs' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resettlement_needs)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resettlement_needs)) AS BIGINT) AS repeated
FROM resettlement_needs
UNION ALL
SELECT 'resettlement_requests' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resettlement_requests)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resettlement_requests)) AS BIGINT) AS repeated
FROM resettlement_requests
UNION ALL
SELECT 'resettlement_submissions' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resettlement_submissions)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resettlement_submissions)) AS BIGINT) AS repeated
FROM resettlement_submissions
UNION ALL
SELECT 'resettlement_departures' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resettlement_departures)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resettlement_departures)) AS BIGINT) AS repeated
FROM resettlement_departures
UNION ALL
SELECT 'country_indicators' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM country_indicators)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM country_indicators)) AS BIGINT) AS repeated
FROM country_indicators
