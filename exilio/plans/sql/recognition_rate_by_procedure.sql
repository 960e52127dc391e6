-- Decision-weighted recognition rate per (year, host code, procedure type).
SELECT year, country_of_asylum_iso, procedure_type, CAST(SUM(dec_recognized) AS BIGINT) AS recognized,
       CAST(SUM(dec_total) AS BIGINT) AS decided,
       SUM(dec_recognized) / NULLIF(CAST(SUM(dec_total) AS DOUBLE), 0) AS recognition_rate
FROM asylum_decisions GROUP BY 1, 2, 3
