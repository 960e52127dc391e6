-- Decision groups whose reported total differs from the sum of the four outcomes.
WITH r AS (
    SELECT year, country_of_asylum_iso, country_of_origin_iso, dec_total,
           dec_recognized + dec_other + dec_rejected + dec_closed AS outcome_sum
    FROM asylum_decisions
    WHERE dec_recognized IS NOT NULL AND dec_other IS NOT NULL AND dec_rejected IS NOT NULL
      AND dec_closed IS NOT NULL AND dec_total IS NOT NULL
)
SELECT year, country_of_asylum_iso, country_of_origin_iso, CAST(COUNT(*) AS BIGINT) AS checked,
       CAST(COUNT(*) FILTER (WHERE dec_total <> outcome_sum) AS BIGINT) AS mismatched,
       CAST(SUM(CASE WHEN dec_total <> outcome_sum THEN dec_total - outcome_sum END) AS BIGINT) AS net_difference
FROM r GROUP BY 1, 2, 3
HAVING COUNT(*) FILTER (WHERE dec_total <> outcome_sum) > 0
