-- Requested cases and persons and submitted persons per (year, month, resettlement code).
WITH u AS (
    SELECT year, month, country_of_resettlement_iso, cases, persons, NULL::BIGINT AS submitted FROM resettlement_requests
    UNION ALL
    SELECT year, month, country_of_resettlement_iso, NULL, NULL, total FROM resettlement_submissions
)
SELECT year, month, country_of_resettlement_iso, CAST(SUM(cases) AS BIGINT) AS requested_cases,
       CAST(SUM(persons) AS BIGINT) AS requested_persons, CAST(SUM(submitted) AS BIGINT) AS submitted_persons
FROM u GROUP BY 1, 2, 3
