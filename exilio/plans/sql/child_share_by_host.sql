-- Share of children among displaced people reported with a full age breakdown, per host.
SELECT year, country_of_asylum_iso,
       CAST(SUM(female_0_4 + female_5_11 + female_12_17 + male_0_4 + male_5_11 + male_12_17) AS BIGINT) AS children,
       CAST(SUM(female_0_4 + female_5_11 + female_12_17 + female_18_59 + female_60_plus + male_0_4 + male_5_11 + male_12_17 + male_18_59 + male_60_plus + COALESCE(female_other, 0) + COALESCE(male_other, 0)) AS BIGINT) AS counted,
       SUM(female_0_4 + female_5_11 + female_12_17 + male_0_4 + male_5_11 + male_12_17) / NULLIF(CAST(SUM(female_0_4 + female_5_11 + female_12_17 + female_18_59 + female_60_plus + male_0_4 + male_5_11 + male_12_17 + male_18_59 + male_60_plus + COALESCE(female_other, 0) + COALESCE(male_other, 0)) AS DOUBLE), 0) AS child_share,
       CAST(COUNT(*) AS BIGINT) AS rows_used
FROM displaced_population
WHERE female_0_4 IS NOT NULL AND female_5_11 IS NOT NULL AND female_12_17 IS NOT NULL AND female_18_59 IS NOT NULL AND female_60_plus IS NOT NULL AND male_0_4 IS NOT NULL AND male_5_11 IS NOT NULL AND male_12_17 IS NOT NULL AND male_18_59 IS NOT NULL AND male_60_plus IS NOT NULL
GROUP BY 1, 2
