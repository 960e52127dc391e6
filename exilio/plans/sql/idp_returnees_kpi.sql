-- IDP return rows beside refugee returns summed per (year, origin code, name), full outer.
WITH r AS (
    SELECT year, country_of_origin_iso, country_of_origin, CAST(SUM(total) AS BIGINT) AS refugees_returnees
    FROM refugee_returns
    GROUP BY year, country_of_origin_iso, country_of_origin
)
SELECT CASE WHEN i.present IS NOT NULL
            THEN coalesce(CAST(i.year AS VARCHAR), '') || '_' || coalesce(i.country_of_origin_iso, '') END AS id,
       COALESCE(i.year, r.year) AS year,
       COALESCE(i.country_of_origin_iso, r.country_of_origin_iso) AS country_of_origin_iso,
       COALESCE(i.country_of_origin, r.country_of_origin) AS country_of_origin,
       i.total AS idp_returnees,
       r.refugees_returnees,
       DATE '2026-01-15' AS by_date
FROM (SELECT *, 1 AS present FROM idp_returns) i
FULL JOIN r ON i.year = r.year AND i.country_of_origin_iso = r.country_of_origin_iso
