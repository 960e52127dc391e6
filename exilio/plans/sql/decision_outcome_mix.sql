-- Share of each of the four decision outcomes per (year, host code).
WITH g AS (
    SELECT year, country_of_asylum_iso,
           COALESCE(SUM(dec_recognized), 0) AS r, COALESCE(SUM(dec_other), 0) AS o,
           COALESCE(SUM(dec_rejected), 0) AS j, COALESCE(SUM(dec_closed), 0) AS c
    FROM asylum_decisions GROUP BY 1, 2
)
SELECT year, country_of_asylum_iso, CAST(r + o + j + c AS BIGINT) AS outcomes,
       r / NULLIF(CAST(r + o + j + c AS DOUBLE), 0) AS recognized_share,
       o / NULLIF(CAST(r + o + j + c AS DOUBLE), 0) AS other_share,
       j / NULLIF(CAST(r + o + j + c AS DOUBLE), 0) AS rejected_share,
       c / NULLIF(CAST(r + o + j + c AS DOUBLE), 0) AS closed_share
FROM g
