-- Every naturalisation row with its relative change from the pair's previous reported row.
SELECT coalesce(CAST(year AS VARCHAR), '') || '_' || coalesce(country_of_asylum_iso, '') || '_' || coalesce(country_of_origin_iso, '') AS id,
       year, country_of_origin, country_of_origin_iso, country_of_asylum, country_of_asylum_iso, total,
       2026011509 AS intake_date,
       (total - prev) / NULLIF(CAST(prev AS DOUBLE), 0) AS naturalization_change
FROM (
    SELECT *, LAG(total) OVER (PARTITION BY country_of_asylum_iso, country_of_origin_iso
                               ORDER BY year ASC NULLS FIRST, total ASC NULLS FIRST,
                                        country_of_asylum ASC NULLS FIRST, country_of_origin ASC NULLS FIRST) AS prev
    FROM naturalisations
)
