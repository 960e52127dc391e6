-- Silver rows of idp_returns for stamp 2026011509: source columns, stamp, slot key, day.
SELECT year,
       country_of_origin,
       country_of_origin_iso,
       total,
       2026011509 AS intake_date,
       coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') AS id_idpreturnees,
       DATE '2026-01-15' AS by_date
FROM idp_returns
