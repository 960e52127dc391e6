-- Dashboard: six KPI tables rolled up per country role and aligned full outer on (year, code, name).
WITH requests_kpi AS (
    WITH pop AS (
        SELECT country_code, 2000 AS year, yr2000 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2015 AS year, yr2015 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2016 AS year, yr2016 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2017 AS year, yr2017 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2018 AS year, yr2018 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2019 AS year, yr2019 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2020 AS year, yr2020 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2021 AS year, yr2021 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2022 AS year, yr2022 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2023 AS year, yr2023 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2024 AS year, yr2024 AS population FROM country_indicators
    ),
    g AS (
        SELECT year, country_of_origin, country_of_origin_iso, country_of_asylum, country_of_asylum_iso,
               CAST(SUM(applied) AS BIGINT) AS applied,
               COALESCE(BOOL_OR(app_pc = 'C'), FALSE) AS app_pc
        FROM asylum_applications
        GROUP BY year, country_of_origin, country_of_origin_iso, country_of_asylum, country_of_asylum_iso
    )
    SELECT g.year, g.country_of_origin, g.country_of_origin_iso, g.country_of_asylum, g.country_of_asylum_iso,
           g.applied, g.app_pc, CAST(p.population AS BIGINT) AS population,
           g.applied / NULLIF(p.population, 0) * 100000.0 AS applied_per_100k,
           concat_ws('_', g.year, g.country_of_origin_iso, g.country_of_asylum_iso) AS id
    FROM g LEFT JOIN pop p ON g.year = p.year AND g.country_of_asylum_iso = p.country_code
),
decisions_kpi AS (
    SELECT year, country_of_origin, country_of_origin_iso, country_of_asylum, country_of_asylum_iso,
           CAST(SUM(dec_recognized) AS BIGINT) AS dec_recognized,
           CAST(SUM(dec_other) AS BIGINT) AS dec_other,
           CAST(SUM(dec_rejected) AS BIGINT) AS dec_rejected,
           CAST(SUM(dec_closed) AS BIGINT) AS dec_closed,
           CAST(SUM(dec_total) AS BIGINT) AS dec_total,
           COALESCE(BOOL_OR(dec_pc = 'C'), FALSE) AS dec_pc,
           SUM(dec_recognized) / NULLIF(SUM(dec_total), 0) AS acceptance_rate,
           concat_ws('_', year, country_of_origin_iso, country_of_asylum_iso) AS id
    FROM asylum_decisions
    GROUP BY year, country_of_origin, country_of_origin_iso, country_of_asylum, country_of_asylum_iso
),
displacement_kpi AS (
    WITH pop AS (
        SELECT country_code, 2000 AS year, yr2000 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2015 AS year, yr2015 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2016 AS year, yr2016 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2017 AS year, yr2017 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2018 AS year, yr2018 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2019 AS year, yr2019 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2020 AS year, yr2020 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2021 AS year, yr2021 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2022 AS year, yr2022 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2023 AS year, yr2023 AS population FROM country_indicators
        UNION ALL
        SELECT country_code, 2024 AS year, yr2024 AS population FROM country_indicators
    )
    SELECT coalesce(CAST(i.year AS VARCHAR), '') || '_' || coalesce(i.country_of_origin_iso, '') AS id,
           i.year, i.country_of_origin, i.country_of_origin_iso, i.total,
           i.total / NULLIF(p.population, 0) * 100000.0 AS displacement_rate_per_100k
    FROM idp_stocks i LEFT JOIN pop p ON i.year = p.year AND i.country_of_origin_iso = p.country_code
),
returns_kpi AS (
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
),
naturalisation_kpi AS (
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
),
resettlement_kpi AS (
    WITH stage1 AS (
        SELECT COALESCE(r.year, d.year) AS year,
               COALESCE(r.country_of_asylum_iso, d.country_of_asylum_iso) AS a_iso,
               COALESCE(r.country_of_origin_iso, d.country_of_origin_iso) AS o_iso,
               COALESCE(r.country_of_resettlement_iso, d.country_of_resettlement_iso) AS r_iso,
               r.country_of_asylum AS rq_a, r.country_of_origin AS rq_o, r.country_of_resettlement AS rq_r,
               d.country_of_asylum AS dp_a, d.country_of_origin AS dp_o, d.country_of_resettlement AS dp_r,
               COALESCE(r.cases, 0) AS cases, COALESCE(r.persons, 0) AS persons,
               COALESCE(d.total, 0) AS departures_total
        FROM resettlement_requests r
        FULL JOIN resettlement_departures d
          ON r.year = d.year AND r.country_of_asylum_iso = d.country_of_asylum_iso
         AND r.country_of_origin_iso = d.country_of_origin_iso
         AND r.country_of_resettlement_iso = d.country_of_resettlement_iso
    ), stage2 AS (
        SELECT COALESCE(stage1.year, n.year) AS year,
               COALESCE(stage1.o_iso, n.country_of_origin_iso) AS o_iso,
               COALESCE(stage1.a_iso, n.country_of_asylum_iso) AS a_iso,
               stage1.r_iso, stage1.rq_a, stage1.rq_o, stage1.rq_r, stage1.dp_a, stage1.dp_o, stage1.dp_r,
               n.country_of_asylum AS nd_a, n.country_of_origin AS nd_o,
               stage1.cases, stage1.persons, stage1.departures_total,
               COALESCE(n.total, 0) AS total_needs
        FROM stage1 FULL JOIN resettlement_needs n
          ON stage1.year = n.year AND stage1.o_iso = n.country_of_origin_iso AND stage1.a_iso = n.country_of_asylum_iso
    ), stage3 AS (
        SELECT COALESCE(stage2.year, s.year) AS year,
               COALESCE(stage2.o_iso, s.country_of_origin_iso) AS o_iso,
               stage2.a_iso,
               COALESCE(stage2.r_iso, s.country_of_resettlement_iso) AS r_iso,
               stage2.rq_a, stage2.rq_o, stage2.rq_r, stage2.dp_a, stage2.dp_o, stage2.dp_r, stage2.nd_a, stage2.nd_o,
               s.country_of_origin AS sb_o, s.country_of_resettlement AS sb_r,
               stage2.cases, stage2.persons, stage2.departures_total, stage2.total_needs,
               s.total AS submissions_total
        FROM stage2 FULL JOIN resettlement_submissions s
          ON stage2.year = s.year AND stage2.o_iso = s.country_of_origin_iso AND stage2.r_iso = s.country_of_resettlement_iso
    )
    SELECT year,
           o_iso AS country_of_origin_iso, COALESCE(rq_o, dp_o, nd_o, sb_o) AS country_of_origin,
           a_iso AS country_of_asylum_iso, COALESCE(rq_a, dp_a, nd_a) AS country_of_asylum,
           r_iso AS country_of_resettlement_iso, COALESCE(rq_r, dp_r, sb_r) AS country_of_resettlement,
           CAST(cases AS BIGINT) AS cases, CAST(persons AS BIGINT) AS persons,
           CAST(departures_total AS BIGINT) AS departures_total, CAST(total_needs AS BIGINT) AS total_needs,
           CAST(submissions_total AS BIGINT) AS submissions_total,
           CAST(total_needs - departures_total AS BIGINT) AS resettlement_gap,
           CASE WHEN total_needs > 0 THEN CAST((2000 * departures_total + total_needs) // (2 * total_needs) AS DOUBLE) / 1000.0 END AS coverage_rate,
           CASE WHEN total_needs > 0 THEN CAST((2000 * persons + total_needs) // (2 * total_needs) AS DOUBLE) / 1000.0 END AS request_vs_needs_ratio,
           CASE WHEN submissions_total > 0 THEN CAST((2000 * persons + submissions_total) // (2 * submissions_total) AS DOUBLE) / 1000.0 END AS submissions_efficiency,
           CASE WHEN submissions_total > 0 THEN CAST((2000 * departures_total + submissions_total) // (2 * submissions_total) AS DOUBLE) / 1000.0 END AS realization_rate,
           concat_ws('_', year, a_iso, o_iso, r_iso) AS id
    FROM stage3
),
requests_by_host AS (SELECT year, country_of_asylum_iso AS country_iso, country_of_asylum AS country,
              CAST(SUM(applied) AS BIGINT) AS total_applied, AVG(applied_per_100k) AS applied_per_100k
       FROM requests_kpi GROUP BY 1, 2, 3),
decisions_by_host AS (SELECT year, country_of_asylum_iso AS country_iso, country_of_asylum AS country,
              AVG(acceptance_rate) AS acceptance_rate
       FROM decisions_kpi GROUP BY 1, 2, 3),
displacement_by_origin AS (SELECT year, country_of_origin_iso AS country_iso, country_of_origin AS country,
              CAST(SUM(total) AS BIGINT) AS internal_displacement_total,
              AVG(displacement_rate_per_100k) AS displacement_rate_per_100k
       FROM displacement_kpi GROUP BY 1, 2, 3),
returns_by_origin AS (SELECT year, country_of_origin_iso AS country_iso, country_of_origin AS country,
              CAST(SUM(idp_returnees) AS BIGINT) AS idp_returnees,
              CAST(SUM(refugees_returnees) AS BIGINT) AS refugees_returnees
       FROM returns_kpi GROUP BY 1, 2, 3),
naturalisation_by_host AS (SELECT year, country_of_asylum_iso AS country_iso, country_of_asylum AS country,
              CAST(SUM(total) AS BIGINT) AS naturalizations_total,
              AVG(naturalization_change) AS naturalization_change
       FROM naturalisation_kpi GROUP BY 1, 2, 3),
resettlement_by_host AS (SELECT year, country_of_asylum_iso AS country_iso, country_of_asylum AS country,
              CAST(SUM(persons) AS BIGINT) AS resettlement_requests,
              CAST(SUM(departures_total) AS BIGINT) AS resettlement_departures,
              CAST(SUM(submissions_total) AS BIGINT) AS resettlement_submissions,
              CAST(SUM(total_needs) AS BIGINT) AS resettlement_needs,
              AVG(resettlement_gap) AS resettlement_gap, AVG(coverage_rate) AS coverage_rate,
              AVG(request_vs_needs_ratio) AS request_vs_needs_ratio,
              AVG(submissions_efficiency) AS submissions_efficiency,
              AVG(realization_rate) AS realization_rate
       FROM resettlement_kpi GROUP BY 1, 2, 3),
keys AS (
    SELECT year, country_iso, country FROM requests_by_host WHERE year IS NOT NULL AND country_iso IS NOT NULL AND country IS NOT NULL
    UNION
    SELECT year, country_iso, country FROM decisions_by_host WHERE year IS NOT NULL AND country_iso IS NOT NULL AND country IS NOT NULL
    UNION
    SELECT year, country_iso, country FROM displacement_by_origin WHERE year IS NOT NULL AND country_iso IS NOT NULL AND country IS NOT NULL
    UNION
    SELECT year, country_iso, country FROM returns_by_origin WHERE year IS NOT NULL AND country_iso IS NOT NULL AND country IS NOT NULL
    UNION
    SELECT year, country_iso, country FROM naturalisation_by_host WHERE year IS NOT NULL AND country_iso IS NOT NULL AND country IS NOT NULL
    UNION
    SELECT year, country_iso, country FROM resettlement_by_host WHERE year IS NOT NULL AND country_iso IS NOT NULL AND country IS NOT NULL
),
matched AS (
    SELECT k.year, k.country_iso, k.country,
           requests_by_host.total_applied,
           requests_by_host.applied_per_100k,
           decisions_by_host.acceptance_rate,
           displacement_by_origin.internal_displacement_total,
           displacement_by_origin.displacement_rate_per_100k,
           returns_by_origin.idp_returnees,
           returns_by_origin.refugees_returnees,
           naturalisation_by_host.naturalizations_total,
           naturalisation_by_host.naturalization_change,
           resettlement_by_host.resettlement_requests,
           resettlement_by_host.resettlement_departures,
           resettlement_by_host.resettlement_submissions,
           resettlement_by_host.resettlement_needs,
           resettlement_by_host.resettlement_gap,
           resettlement_by_host.coverage_rate,
           resettlement_by_host.request_vs_needs_ratio,
           resettlement_by_host.submissions_efficiency,
           resettlement_by_host.realization_rate
    FROM keys k
    LEFT JOIN requests_by_host ON k.year = requests_by_host.year AND k.country_iso = requests_by_host.country_iso AND k.country = requests_by_host.country
    LEFT JOIN decisions_by_host ON k.year = decisions_by_host.year AND k.country_iso = decisions_by_host.country_iso AND k.country = decisions_by_host.country
    LEFT JOIN displacement_by_origin ON k.year = displacement_by_origin.year AND k.country_iso = displacement_by_origin.country_iso AND k.country = displacement_by_origin.country
    LEFT JOIN returns_by_origin ON k.year = returns_by_origin.year AND k.country_iso = returns_by_origin.country_iso AND k.country = returns_by_origin.country
    LEFT JOIN naturalisation_by_host ON k.year = naturalisation_by_host.year AND k.country_iso = naturalisation_by_host.country_iso AND k.country = naturalisation_by_host.country
    LEFT JOIN resettlement_by_host ON k.year = resettlement_by_host.year AND k.country_iso = resettlement_by_host.country_iso AND k.country = resettlement_by_host.country
),
unmatched AS (
    SELECT * FROM requests_by_host WHERE year IS NULL OR country_iso IS NULL OR country IS NULL
    UNION ALL BY NAME
    SELECT * FROM decisions_by_host WHERE year IS NULL OR country_iso IS NULL OR country IS NULL
    UNION ALL BY NAME
    SELECT * FROM displacement_by_origin WHERE year IS NULL OR country_iso IS NULL OR country IS NULL
    UNION ALL BY NAME
    SELECT * FROM returns_by_origin WHERE year IS NULL OR country_iso IS NULL OR country IS NULL
    UNION ALL BY NAME
    SELECT * FROM naturalisation_by_host WHERE year IS NULL OR country_iso IS NULL OR country IS NULL
    UNION ALL BY NAME
    SELECT * FROM resettlement_by_host WHERE year IS NULL OR country_iso IS NULL OR country IS NULL
),
rows_ AS (
    SELECT * FROM matched
    UNION ALL BY NAME
    SELECT * FROM unmatched
)
SELECT year, country_iso, country,
       total_applied,
       applied_per_100k,
       acceptance_rate,
       internal_displacement_total,
       displacement_rate_per_100k,
       idp_returnees,
       refugees_returnees,
       naturalizations_total,
       naturalization_change,
       resettlement_requests,
       resettlement_departures,
       resettlement_submissions,
       resettlement_needs,
       resettlement_gap,
       coverage_rate,
       request_vs_needs_ratio,
       submissions_efficiency,
       realization_rate,
       concat_ws('_', year, country_iso) AS id
FROM rows_
