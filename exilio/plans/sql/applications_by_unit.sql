-- Applications per host and year split by counting unit.
SELECT year, country_of_asylum_iso, app_pc, CAST(SUM(applied) AS BIGINT) AS applied, CAST(COUNT(*) AS BIGINT) AS rows
FROM asylum_applications GROUP BY 1, 2, 3
