-- Rows written per silver table; the population reshape has eleven rows per input row.
SELECT 'asylumapplications' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM asylum_applications
UNION ALL
SELECT 'asylumdecisions' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM asylum_decisions
UNION ALL
SELECT 'population' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM displaced_population
UNION ALL
SELECT 'idpidmc' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM idp_stocks
UNION ALL
SELECT 'idpreturnees' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM idp_returns
UNION ALL
SELECT 'refugeereturnees' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM refugee_returns
UNION ALL
SELECT 'refugeenaturalization' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM naturalisations
UNION ALL
SELECT 'resettlementneeds' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM resettlement_needs
UNION ALL
SELECT 'resettlementsubmissionrequests' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM resettlement_requests
UNION ALL
SELECT 'resettlementsubmissions' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM resettlement_submissions
UNION ALL
SELECT 'resettlementdepartures' AS entity, CAST(COUNT(*) * 1 AS BIGINT) AS rows FROM resettlement_departures
UNION ALL
SELECT 'worlddevelopmentindicators' AS entity, CAST(COUNT(*) * 11 AS BIGINT) AS rows FROM country_indicators
