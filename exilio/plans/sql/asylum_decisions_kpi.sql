-- Decision outcome sums per (year, origin, host) and acceptance rate on the reported total.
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
