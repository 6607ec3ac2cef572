"""Data quality audits for the raw inputs and the load outputs."""
