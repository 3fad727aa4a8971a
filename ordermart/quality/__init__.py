"""Data quality checks on the source tables and source-to-mart reconciliation."""
