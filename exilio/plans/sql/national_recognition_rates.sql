-- Decision-weighted recognition rate per (year, country_of_asylum_iso).
SELECT year, country_of_asylum_iso, CAST(SUM(dec_recognized) AS BIGINT) AS recognized,
       CAST(SUM(dec_total) AS BIGINT) AS decided,
       SUM(dec_recognized) / NULLIF(SUM(dec_total), 0) AS recognition_rate
FROM asylum_decisions GROUP BY 1, 2
