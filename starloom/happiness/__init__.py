"""Star schema and analyses for the yearly happiness feed."""
