"""Data quality checks for load completeness, quote anomalies and ambiguous coin identities."""
