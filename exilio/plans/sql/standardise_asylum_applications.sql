-- Silver rows of asylum_applications for stamp 2026011509: source columns, stamp, slot key, day.
SELECT year,
       country_of_asylum,
       country_of_origin,
       country_of_asylum_iso,
       country_of_origin_iso,
       procedure_type,
       application_type,
       decision_level,
       app_pc,
       applied,
       2026011509 AS intake_date,
       coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') || '_' || coalesce(CAST(procedure_type AS VARCHAR), '') || '_' || coalesce(CAST(application_type AS VARCHAR), '') || '_' || coalesce(CAST(decision_level AS VARCHAR), '') || '_' || coalesce(CAST(app_pc AS VARCHAR), '') AS id_asylumapplications,
       DATE '2026-01-15' AS by_date
FROM asylum_applications
