-- Silver rows of resettlement_departures for stamp 2026011509: source columns, stamp, slot key, day.
SELECT year,
       country_of_asylum,
       country_of_origin,
       country_of_resettlement,
       country_of_asylum_iso,
       country_of_origin_iso,
       country_of_resettlement_iso,
       total,
       2026011509 AS intake_date,
       coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_resettlement_iso AS VARCHAR), '') AS id_resettlementdepartures,
       DATE '2026-01-15' AS by_date
FROM resettlement_departures
