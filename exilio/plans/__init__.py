"""Jobs and reports built from the operators: KPI tables, pipeline runs, analytics, quality, graph, models."""
