-- Share of projected resettlement needs met by departures, per origin and year.
WITH u AS (
    SELECT year, country_of_origin_iso, total AS needs, NULL::BIGINT AS departed FROM resettlement_needs
    UNION ALL SELECT year, country_of_origin_iso, NULL, total FROM resettlement_departures
), g AS (
    SELECT year, country_of_origin_iso, COALESCE(SUM(needs), 0) AS needs, COALESCE(SUM(departed), 0) AS departed
    FROM u GROUP BY 1, 2
)
SELECT year, country_of_origin_iso, CAST(needs AS BIGINT) AS needs, CAST(departed AS BIGINT) AS departed,
       CAST(needs - departed AS BIGINT) AS gap,
       CASE WHEN needs > 0 THEN CAST((2000 * departed + needs) // (2 * needs) AS DOUBLE) / 1000.0 END AS coverage
FROM g
