-- Silver rows of asylum_decisions for stamp 2026011509: source columns, stamp, slot key, day.
SELECT year,
       country_of_asylum,
       country_of_origin,
       country_of_asylum_iso,
       country_of_origin_iso,
       procedure_type,
       dec_level,
       dec_pc,
       dec_recognized,
       dec_other,
       dec_rejected,
       dec_closed,
       dec_total,
       2026011509 AS intake_date,
       coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') || '_' || coalesce(CAST(procedure_type AS VARCHAR), '') || '_' || coalesce(CAST(dec_level AS VARCHAR), '') || '_' || coalesce(CAST(dec_pc AS VARCHAR), '') AS id_asylumdecisions,
       DATE '2026-01-15' AS by_date
FROM asylum_decisions
