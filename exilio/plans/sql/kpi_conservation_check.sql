-- Source totals against KPI totals for applications, decisions and the resettlement alignment.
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
), decisions_kpi AS (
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
), resettlement_kpi AS (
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
), t AS (
    SELECT 'applied' AS measure, (SELECT COALESCE(SUM(COALESCE(applied, 0)), 0) FROM asylum_applications) AS s, (SELECT COALESCE(SUM(COALESCE(applied, 0)), 0) FROM requests_kpi) AS k
    UNION ALL SELECT 'dec_total', (SELECT COALESCE(SUM(COALESCE(dec_total, 0)), 0) FROM asylum_decisions), (SELECT COALESCE(SUM(COALESCE(dec_total, 0)), 0) FROM decisions_kpi)
    UNION ALL SELECT 'persons', (SELECT COALESCE(SUM(COALESCE(persons, 0)), 0) FROM resettlement_requests), (SELECT COALESCE(SUM(COALESCE(persons, 0)), 0) FROM resettlement_kpi)
    UNION ALL SELECT 'departures', (SELECT COALESCE(SUM(COALESCE(total, 0)), 0) FROM resettlement_departures), (SELECT COALESCE(SUM(COALESCE(departures_total, 0)), 0) FROM resettlement_kpi)
    UNION ALL SELECT 'needs', (SELECT COALESCE(SUM(COALESCE(total, 0)), 0) FROM resettlement_needs), (SELECT COALESCE(SUM(COALESCE(total_needs, 0)), 0) FROM resettlement_kpi)
    UNION ALL SELECT 'submissions', (SELECT COALESCE(SUM(COALESCE(total, 0)), 0) FROM resettlement_submissions), (SELECT COALESCE(SUM(COALESCE(submissions_total, 0)), 0) FROM resettlement_kpi)
)
SELECT measure, CAST(s AS BIGINT) AS source_total, CAST(k AS BIGINT) AS kpi_total, k / NULLIF(CAST(s AS DOUBLE), 0) AS ratio
FROM t
