-- Applications per (year, origin code) and the number of hosts that received some.
SELECT year, country_of_origin_iso, CAST(SUM(applied) AS BIGINT) AS applied,
       CAST(COUNT(DISTINCT CASE WHEN applied > 0 THEN country_of_asylum_iso END) AS BIGINT) AS hosts
FROM asylum_applications GROUP BY 1, 2
