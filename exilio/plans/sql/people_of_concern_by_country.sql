-- Five sums per year and country, and their sum.
WITH u AS (
    SELECT year, country_of_asylum_iso AS country_iso, 'hosted' AS part, total FROM displaced_population
    UNION ALL
    SELECT year, country_of_asylum_iso AS country_iso, 'separate_mandate' AS part, total FROM palestine_refugees
    UNION ALL
    SELECT year, country_of_origin_iso AS country_iso, 'internally_displaced' AS part, total FROM idp_stocks
    UNION ALL
    SELECT year, country_of_origin_iso AS country_iso, 'returned_refugees' AS part, total FROM refugee_returns
    UNION ALL
    SELECT year, country_of_origin_iso AS country_iso, 'returned_idps' AS part, total FROM idp_returns
)
SELECT year, country_iso, CAST(SUM(total) FILTER (part = 'hosted') AS BIGINT) AS hosted, CAST(SUM(total) FILTER (part = 'separate_mandate') AS BIGINT) AS separate_mandate, CAST(SUM(total) FILTER (part = 'internally_displaced') AS BIGINT) AS internally_displaced, CAST(SUM(total) FILTER (part = 'returned_refugees') AS BIGINT) AS returned_refugees, CAST(SUM(total) FILTER (part = 'returned_idps') AS BIGINT) AS returned_idps,
       CAST(SUM(total) AS BIGINT) AS people
FROM u GROUP BY year, country_iso
