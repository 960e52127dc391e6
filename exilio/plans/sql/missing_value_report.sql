-- NULL cells per column of every extract.
SELECT 'asylum_applications' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_applications' AS table_name, 'country_of_asylum' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_applications' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_applications' AS table_name, 'country_of_asylum_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum_iso" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_applications' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_applications' AS table_name, 'procedure_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "procedure_type" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_applications' AS table_name, 'application_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "application_type" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_applications' AS table_name, 'decision_level' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "decision_level" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_applications' AS table_name, 'app_pc' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "app_pc" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_applications' AS table_name, 'applied' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "applied" IS NULL) AS BIGINT) AS nulls FROM asylum_applications
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'country_of_asylum' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'country_of_asylum_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum_iso" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'procedure_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "procedure_type" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'dec_level' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "dec_level" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'dec_pc' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "dec_pc" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'dec_recognized' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "dec_recognized" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'dec_other' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "dec_other" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'dec_rejected' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "dec_rejected" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'dec_closed' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "dec_closed" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'asylum_decisions' AS table_name, 'dec_total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "dec_total" IS NULL) AS BIGINT) AS nulls FROM asylum_decisions
UNION ALL
SELECT 'displaced_population' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'country_of_asylum' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'country_of_asylum_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum_iso" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'female_0_4' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "female_0_4" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'female_5_11' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "female_5_11" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'female_12_17' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "female_12_17" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'female_18_59' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "female_18_59" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'female_60_plus' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "female_60_plus" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'female_other' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "female_other" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'female_total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "female_total" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'male_0_4' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "male_0_4" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'male_5_11' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "male_5_11" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'male_12_17' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "male_12_17" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'male_18_59' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "male_18_59" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'male_60_plus' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "male_60_plus" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'male_other' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "male_other" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'male_total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "male_total" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'displaced_population' AS table_name, 'total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "total" IS NULL) AS BIGINT) AS nulls FROM displaced_population
UNION ALL
SELECT 'idp_stocks' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM idp_stocks
UNION ALL
SELECT 'idp_stocks' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM idp_stocks
UNION ALL
SELECT 'idp_stocks' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM idp_stocks
UNION ALL
SELECT 'idp_stocks' AS table_name, 'total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "total" IS NULL) AS BIGINT) AS nulls FROM idp_stocks
UNION ALL
SELECT 'idp_returns' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM idp_returns
UNION ALL
SELECT 'idp_returns' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM idp_returns
UNION ALL
SELECT 'idp_returns' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM idp_returns
UNION ALL
SELECT 'idp_returns' AS table_name, 'total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "total" IS NULL) AS BIGINT) AS nulls FROM idp_returns
UNION ALL
SELECT 'refugee_returns' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM refugee_returns
UNION ALL
SELECT 'refugee_returns' AS table_name, 'country_of_asylum' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum" IS NULL) AS BIGINT) AS nulls FROM refugee_returns
UNION ALL
SELECT 'refugee_returns' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM refugee_returns
UNION ALL
SELECT 'refugee_returns' AS table_name, 'country_of_asylum_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum_iso" IS NULL) AS BIGINT) AS nulls FROM refugee_returns
UNION ALL
SELECT 'refugee_returns' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM refugee_returns
UNION ALL
SELECT 'refugee_returns' AS table_name, 'total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "total" IS NULL) AS BIGINT) AS nulls FROM refugee_returns
UNION ALL
SELECT 'naturalisations' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM naturalisations
UNION ALL
SELECT 'naturalisations' AS table_name, 'country_of_asylum' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum" IS NULL) AS BIGINT) AS nulls FROM naturalisations
UNION ALL
SELECT 'naturalisations' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM naturalisations
UNION ALL
SELECT 'naturalisations' AS table_name, 'country_of_asylum_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum_iso" IS NULL) AS BIGINT) AS nulls FROM naturalisations
UNION ALL
SELECT 'naturalisations' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM naturalisations
UNION ALL
SELECT 'naturalisations' AS table_name, 'total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "total" IS NULL) AS BIGINT) AS nulls FROM naturalisations
UNION ALL
SELECT 'resettlement_needs' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM resettlement_needs
UNION ALL
SELECT 'resettlement_needs' AS table_name, 'country_of_asylum' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum" IS NULL) AS BIGINT) AS nulls FROM resettlement_needs
UNION ALL
SELECT 'resettlement_needs' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM resettlement_needs
UNION ALL
SELECT 'resettlement_needs' AS table_name, 'country_of_asylum_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_needs
UNION ALL
SELECT 'resettlement_needs' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_needs
UNION ALL
SELECT 'resettlement_needs' AS table_name, 'total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "total" IS NULL) AS BIGINT) AS nulls FROM resettlement_needs
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'country_of_asylum' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'country_of_resettlement' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_resettlement" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'country_of_asylum_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'country_of_resettlement_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_resettlement_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'cases' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "cases" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'persons' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "persons" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_requests' AS table_name, 'month' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "month" IS NULL) AS BIGINT) AS nulls FROM resettlement_requests
UNION ALL
SELECT 'resettlement_submissions' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM resettlement_submissions
UNION ALL
SELECT 'resettlement_submissions' AS table_name, 'country_of_resettlement' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_resettlement" IS NULL) AS BIGINT) AS nulls FROM resettlement_submissions
UNION ALL
SELECT 'resettlement_submissions' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM resettlement_submissions
UNION ALL
SELECT 'resettlement_submissions' AS table_name, 'country_of_resettlement_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_resettlement_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_submissions
UNION ALL
SELECT 'resettlement_submissions' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_submissions
UNION ALL
SELECT 'resettlement_submissions' AS table_name, 'total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "total" IS NULL) AS BIGINT) AS nulls FROM resettlement_submissions
UNION ALL
SELECT 'resettlement_submissions' AS table_name, 'month' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "month" IS NULL) AS BIGINT) AS nulls FROM resettlement_submissions
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "year" IS NULL) AS BIGINT) AS nulls FROM resettlement_departures
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'country_of_asylum' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum" IS NULL) AS BIGINT) AS nulls FROM resettlement_departures
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'country_of_origin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin" IS NULL) AS BIGINT) AS nulls FROM resettlement_departures
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'country_of_resettlement' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_resettlement" IS NULL) AS BIGINT) AS nulls FROM resettlement_departures
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'country_of_asylum_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_asylum_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_departures
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'country_of_origin_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_origin_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_departures
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'country_of_resettlement_iso' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_of_resettlement_iso" IS NULL) AS BIGINT) AS nulls FROM resettlement_departures
UNION ALL
SELECT 'resettlement_departures' AS table_name, 'total' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "total" IS NULL) AS BIGINT) AS nulls FROM resettlement_departures
UNION ALL
SELECT 'country_indicators' AS table_name, 'series_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "series_name" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'series_code' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "series_code" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'country_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_name" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'country_code' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "country_code" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr1990' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr1990" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2000' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2000" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2015' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2015" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2016' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2016" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2017' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2017" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2018' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2018" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2019' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2019" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2020' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2020" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2021' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2021" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2022' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2022" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2023' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2023" IS NULL) AS BIGINT) AS nulls FROM country_indicators
UNION ALL
SELECT 'country_indicators' AS table_name, 'yr2024' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE "yr2024" IS NULL) AS BIGINT) AS nulls FROM country_indicators
