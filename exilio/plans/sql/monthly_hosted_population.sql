-- Every pair looked up month by month: its own sum, else its latest earlier one.
WITH r AS (
    SELECT year, country_of_asylum_iso AS host, country_of_origin_iso AS origin, list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], month) AS m,
           SUM(refugees) AS refugees, SUM(asylum_seekers) AS seekers
    FROM (SELECT DISTINCT * FROM nowcasting) WHERE year IS NOT NULL AND list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], month) > 0 GROUP BY ALL
), grid AS (
    SELECT year, host, origin, UNNEST(RANGE(1, hi + 1)) AS m
    FROM (SELECT DISTINCT year, host, origin FROM r) JOIN (SELECT year, MAX(m) AS hi FROM r GROUP BY year) USING (year)
), cells AS (
    SELECT g.year, g.host, g.m,
           COALESCE(MAX(r.refugees) FILTER (r.m = g.m), ARG_MAX(r.refugees, r.m) FILTER (g.host IS NOT NULL AND g.origin IS NOT NULL AND r.refugees IS NOT NULL), 0) AS refugees,
           COALESCE(MAX(r.seekers) FILTER (r.m = g.m), ARG_MAX(r.seekers, r.m) FILTER (g.host IS NOT NULL AND g.origin IS NOT NULL AND r.seekers IS NOT NULL), 0) AS seekers,
           (g.host IS NOT NULL AND g.origin IS NOT NULL AND MAX(r.m) < g.m)::INT AS stale
    FROM grid g LEFT JOIN r ON r.year = g.year AND r.host IS NOT DISTINCT FROM g.host AND r.origin IS NOT DISTINCT FROM g.origin AND r.m <= g.m
    GROUP BY g.year, g.host, g.origin, g.m
), hosts AS (
    SELECT year, host, m, SUM(refugees) AS refugees, SUM(seekers) AS seekers, COALESCE(SUM(stale), 0) AS stale FROM cells GROUP BY ALL
), annual AS (
    SELECT year, country_of_asylum_iso AS host, SUM(total) AS published FROM (SELECT DISTINCT * FROM displaced_population) GROUP BY ALL
)
SELECT h.year, h.host AS country_of_asylum_iso, CAST(m AS INTEGER) AS month, CAST(refugees AS BIGINT) AS refugees,
       CAST(seekers AS BIGINT) AS asylum_seekers, CAST(stale AS BIGINT) AS stale_pairs, CAST(published AS BIGINT) AS published,
       CASE WHEN published <> 0 THEN (refugees + seekers - published)::DOUBLE / published END AS change
FROM hosts h LEFT JOIN annual a ON a.year = h.year - 1 AND a.host IS NOT DISTINCT FROM h.host
