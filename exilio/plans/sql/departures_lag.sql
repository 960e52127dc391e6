-- Submissions and departures matched first in, first out, by joining overlapping ranges of running totals.
WITH entries AS (SELECT country_of_resettlement_iso, country_of_origin_iso, 12 * year + list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], month) AS t, total AS people FROM resettlement_submissions WHERE total > 0 AND year IS NOT NULL AND list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], month) > 0),
exits AS (SELECT country_of_resettlement_iso, country_of_origin_iso, 12 * year + list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], month) AS t, total AS people FROM resettlement_departure_months WHERE total > 0 AND year IS NOT NULL AND list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], month) > 0),
steps AS (
    SELECT country_of_resettlement_iso, country_of_origin_iso, t, SUM(came) AS came, SUM(went) AS went
    FROM (SELECT country_of_resettlement_iso, country_of_origin_iso, t, people AS came, 0 AS went FROM entries UNION ALL SELECT country_of_resettlement_iso, country_of_origin_iso, t, 0, people FROM exits) GROUP BY ALL
), totals AS (
    SELECT *, SUM(came) OVER w AS all_came, SUM(went) OVER w AS all_went FROM steps WINDOW w AS (PARTITION BY country_of_resettlement_iso, country_of_origin_iso ORDER BY t)
), served AS (
    SELECT *, all_went + LEAST(0, MIN(all_came - all_went) OVER (PARTITION BY country_of_resettlement_iso, country_of_origin_iso ORDER BY t)) AS served FROM totals
), ranges AS (
    SELECT *, served - COALESCE(LAG(served) OVER (PARTITION BY country_of_resettlement_iso, country_of_origin_iso ORDER BY t), 0) AS matched FROM served
), pairs AS (
    SELECT a.country_of_resettlement_iso, a.country_of_origin_iso, a.t AS entered, b.t AS gone,
           LEAST(a.all_came, b.served) - GREATEST(a.all_came - a.came, b.served - b.matched) AS people
    FROM ranges a JOIN ranges b ON a.country_of_resettlement_iso IS NOT DISTINCT FROM b.country_of_resettlement_iso AND a.country_of_origin_iso IS NOT DISTINCT FROM b.country_of_origin_iso AND a.all_came > b.served - b.matched AND b.served > a.all_came - a.came
    WHERE a.came > 0 AND b.matched > 0
), sums AS (
    SELECT country_of_resettlement_iso AS c, SUM(came) AS submitted, SUM(went) AS departed, SUM(matched) AS matched FROM ranges GROUP BY 1
), lags AS (
    SELECT country_of_resettlement_iso AS c, SUM((gone - entered) * people)::DOUBLE / SUM(people) AS mean_lag FROM pairs GROUP BY 1
)
SELECT sums.c AS country_of_resettlement_iso, submitted::BIGINT AS submitted, departed::BIGINT AS departed, matched::BIGINT AS matched, mean_lag
FROM sums LEFT JOIN lags ON sums.c IS NOT DISTINCT FROM lags.c
