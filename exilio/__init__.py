"""exilio: forced-displacement statistics on Spark, from landed extracts to KPI tables."""
