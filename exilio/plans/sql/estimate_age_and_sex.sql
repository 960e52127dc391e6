-- People of unknown age or sex, spread in proportion to the groups reported for their year and origin.
WITH numbered AS (
    SELECT row_number() OVER () AS id, * FROM displaced_population
), counts AS (
    SELECT id, year, country_of_asylum_iso, country_of_origin_iso,
           greatest(coalesce(female_total, 0), 0) AS f_total, greatest(coalesce(male_total, 0), 0) AS m_total,
           greatest(coalesce(total, 0), 0) AS t,
           unnest(['female', 'female', 'female', 'female', 'female', 'male', 'male', 'male', 'male', 'male']) AS sex,
           unnest(['0_4', '5_11', '12_17', '18_59', '60_plus', '0_4', '5_11', '12_17', '18_59', '60_plus']) AS age_group,
           unnest([female_0_4, female_5_11, female_12_17, female_18_59, female_60_plus,
                   male_0_4, male_5_11, male_12_17, male_18_59, male_60_plus]) AS n
    FROM numbered
), groups AS (
    SELECT * REPLACE (greatest(coalesce(n, 0), 0) AS n) FROM counts
), by_sex AS (
    SELECT id, year, country_of_asylum_iso AS host, country_of_origin_iso AS origin, f_total, m_total, t,
           sum(CASE sex WHEN 'female' THEN n ELSE 0 END) AS fg, sum(CASE sex WHEN 'male' THEN n ELSE 0 END) AS mg
    FROM groups GROUP BY ALL
), raised AS (
    SELECT year, host, origin, t, fg, mg, greatest(f_total, fg) AS f, greatest(m_total, mg) AS m FROM by_sex
), open AS (
    SELECT year, host, origin, sum(f - fg) AS unaged_f, sum(m - mg) AS unaged_m, sum(greatest(t, f + m) - f - m) AS unsexed
    FROM raised GROUP BY ALL
), reported AS (
    SELECT year, country_of_asylum_iso AS host, country_of_origin_iso AS origin, sex, age_group, sum(n) AS n
    FROM groups GROUP BY ALL
), weighted AS (
    SELECT *,
           sum(n) OVER (PARTITION BY year, origin, sex, age_group) AS o, sum(n) OVER (PARTITION BY year, origin, sex) AS o_sex,
           sum(n) OVER (PARTITION BY year, origin) AS o_all,
           sum(n) OVER (PARTITION BY year, sex, age_group) AS y, sum(n) OVER (PARTITION BY year, sex) AS y_sex,
           sum(n) OVER (PARTITION BY year) AS y_all
    FROM reported
)
SELECT w.year, w.host AS country_of_asylum_iso, w.origin AS country_of_origin_iso, w.sex, w.age_group,
       CAST(w.n AS BIGINT) AS reported,
       CAST(w.n AS DOUBLE)
       + CAST(CASE w.sex WHEN 'female' THEN unaged_f ELSE unaged_m END AS DOUBLE)
         * CASE WHEN o_sex > 0 THEN CAST(o AS DOUBLE) / CAST(o_sex AS DOUBLE)
                WHEN y_sex > 0 THEN CAST(y AS DOUBLE) / CAST(y_sex AS DOUBLE) ELSE CAST(0.2 AS DOUBLE) END
       + CAST(unsexed AS DOUBLE)
         * CASE WHEN o_all > 0 THEN CAST(o AS DOUBLE) / CAST(o_all AS DOUBLE)
                WHEN y_all > 0 THEN CAST(y AS DOUBLE) / CAST(y_all AS DOUBLE) ELSE CAST(0.1 AS DOUBLE) END AS estimated
FROM weighted w JOIN open
  ON w.year IS NOT DISTINCT FROM open.year AND w.host IS NOT DISTINCT FROM open.host AND w.origin IS NOT DISTINCT FROM open.origin
