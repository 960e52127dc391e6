-- Claims matched first in, first out per host and origin; a host has every year from its first to its last.
WITH entries AS (SELECT country_of_asylum_iso, country_of_origin_iso, year AS t, applied AS people FROM asylum_applications WHERE applied > 0 AND year IS NOT NULL),
exits AS (SELECT country_of_asylum_iso, country_of_origin_iso, year AS t, dec_total AS people FROM asylum_decisions WHERE dec_total > 0 AND year IS NOT NULL),
steps AS (
    SELECT country_of_asylum_iso, country_of_origin_iso, t, SUM(came) AS came, SUM(went) AS went
    FROM (SELECT country_of_asylum_iso, country_of_origin_iso, t, people AS came, 0 AS went FROM entries UNION ALL SELECT country_of_asylum_iso, country_of_origin_iso, t, 0, people FROM exits) GROUP BY ALL
), totals AS (
    SELECT *, SUM(came) OVER w AS all_came, SUM(went) OVER w AS all_went FROM steps WINDOW w AS (PARTITION BY country_of_asylum_iso, country_of_origin_iso ORDER BY t)
), served AS (
    SELECT *, all_went + LEAST(0, MIN(all_came - all_went) OVER (PARTITION BY country_of_asylum_iso, country_of_origin_iso ORDER BY t)) AS served FROM totals
), ranges AS (
    SELECT *, served - COALESCE(LAG(served) OVER (PARTITION BY country_of_asylum_iso, country_of_origin_iso ORDER BY t), 0) AS matched FROM served
), pairs AS (
    SELECT a.country_of_asylum_iso, a.country_of_origin_iso, a.t AS entered, b.t AS gone,
           LEAST(a.all_came, b.served) - GREATEST(a.all_came - a.came, b.served - b.matched) AS people
    FROM ranges a JOIN ranges b ON a.country_of_asylum_iso IS NOT DISTINCT FROM b.country_of_asylum_iso AND a.country_of_origin_iso IS NOT DISTINCT FROM b.country_of_origin_iso AND a.all_came > b.served - b.matched AND b.served > a.all_came - a.came
    WHERE a.came > 0 AND b.matched > 0
), years AS (
    SELECT host, UNNEST(RANGE(lo, hi + 1)) AS y FROM (
        SELECT country_of_asylum_iso AS host, MIN(t) AS lo, MAX(t) AS hi FROM steps GROUP BY 1)
), decided AS (
    SELECT country_of_asylum_iso AS host, t AS y, SUM(went) AS decided, SUM(matched) AS matched FROM ranges GROUP BY 1, 2
), waits AS (
    SELECT country_of_asylum_iso AS host, gone AS y, SUM((gone - entered) * people)::DOUBLE / SUM(people) AS mean_wait FROM pairs GROUP BY 1, 2
), taken AS (
    SELECT y, r.country_of_asylum_iso AS host, r.country_of_origin_iso AS origin, r.t, ANY_VALUE(r.came) AS came,
           COALESCE(SUM(p.people), 0) AS taken
    FROM years JOIN ranges r ON r.country_of_asylum_iso IS NOT DISTINCT FROM years.host AND r.t <= y AND r.came > 0
    LEFT JOIN pairs p ON p.country_of_asylum_iso IS NOT DISTINCT FROM r.country_of_asylum_iso
        AND p.country_of_origin_iso IS NOT DISTINCT FROM r.country_of_origin_iso AND p.entered = r.t AND p.gone <= y
    GROUP BY 1, 2, 3, 4
), pending AS (
    SELECT y, host, SUM(came - taken) AS pending, SUM((came - taken) * (y - t))::DOUBLE AS age FROM taken GROUP BY 1, 2
)
SELECT CAST(years.y AS INTEGER) AS year, years.host AS country_of_asylum_iso, CAST(COALESCE(decided, 0) AS BIGINT) AS decided,
       CAST(COALESCE(matched, 0) AS BIGINT) AS matched, mean_wait, CAST(COALESCE(pending, 0) AS BIGINT) AS pending,
       CASE WHEN pending > 0 THEN age / pending END AS mean_pending_age
FROM years LEFT JOIN decided d ON d.y = years.y AND d.host IS NOT DISTINCT FROM years.host
LEFT JOIN waits w ON w.y = years.y AND w.host IS NOT DISTINCT FROM years.host
LEFT JOIN pending p ON p.y = years.y AND p.host IS NOT DISTINCT FROM years.host
