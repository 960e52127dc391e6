"""Reusable DataFrame operators: standardising, lookups, alignments and ordered lags."""
