-- Silver rows of displaced_population for stamp 2026011509: source columns, stamp, slot key, day.
SELECT year,
       country_of_asylum,
       country_of_origin,
       country_of_asylum_iso,
       country_of_origin_iso,
       female_0_4,
       female_5_11,
       female_12_17,
       female_18_59,
       female_60_plus,
       female_other,
       female_total,
       male_0_4,
       male_5_11,
       male_12_17,
       male_18_59,
       male_60_plus,
       male_other,
       male_total,
       total,
       2026011509 AS intake_date,
       coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(CAST(country_of_asylum_iso AS VARCHAR), '') || '_' || coalesce(CAST(country_of_origin_iso AS VARCHAR), '') AS id_population,
       DATE '2026-01-15' AS by_date
FROM displaced_population
