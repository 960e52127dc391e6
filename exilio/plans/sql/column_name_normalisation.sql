-- Stored headers of the twelve extracts, already in normalised form.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_column, column_name AS normalised
FROM information_schema.columns
WHERE table_name IN ('asylum_applications', 'asylum_decisions', 'displaced_population', 'idp_stocks', 'idp_returns', 'refugee_returns', 'naturalisations', 'resettlement_needs', 'resettlement_requests', 'resettlement_submissions', 'resettlement_departures', 'country_indicators')
