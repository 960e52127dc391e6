-- Requests, departures, needs and submissions aligned per flow by three full outer joins.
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
