-- Distance of each silver key from unique.
SELECT 'asylum_applications' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') || '_' || coalesce(CAST(procedure_type AS VARCHAR), '') || '_' || coalesce(CAST(application_type AS VARCHAR), '') || '_' || coalesce(CAST(decision_level AS VARCHAR), '') || '_' || coalesce(CAST(app_pc AS VARCHAR), '') AS k, COUNT(*) AS n FROM asylum_applications GROUP BY 1)
UNION ALL
SELECT 'asylum_decisions' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') || '_' || coalesce(CAST(procedure_type AS VARCHAR), '') || '_' || coalesce(CAST(dec_level AS VARCHAR), '') || '_' || coalesce(CAST(dec_pc AS VARCHAR), '') AS k, COUNT(*) AS n FROM asylum_decisions GROUP BY 1)
UNION ALL
SELECT 'displaced_population' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') AS k, COUNT(*) AS n FROM displaced_population GROUP BY 1)
UNION ALL
SELECT 'idp_stocks' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') AS k, COUNT(*) AS n FROM idp_stocks GROUP BY 1)
UNION ALL
SELECT 'idp_returns' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') AS k, COUNT(*) AS n FROM idp_returns GROUP BY 1)
UNION ALL
SELECT 'refugee_returns' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') AS k, COUNT(*) AS n FROM refugee_returns GROUP BY 1)
UNION ALL
SELECT 'naturalisations' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') AS k, COUNT(*) AS n FROM naturalisations GROUP BY 1)
UNION ALL
SELECT 'resettlement_needs' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') AS k, COUNT(*) AS n FROM resettlement_needs GROUP BY 1)
UNION ALL
SELECT 'resettlement_requests' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_resettlement_iso AS VARCHAR), '') AS k, COUNT(*) AS n FROM resettlement_requests GROUP BY 1)
UNION ALL
SELECT 'resettlement_submissions' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_resettlement_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') AS k, COUNT(*) AS n FROM resettlement_submissions GROUP BY 1)
UNION ALL
SELECT 'resettlement_departures' AS table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_resettlement_iso AS VARCHAR), '') AS k, COUNT(*) AS n FROM resettlement_departures GROUP BY 1)
