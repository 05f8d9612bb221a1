"""Star schema, data quality reports, analyses and models for the taxi trip feed."""
