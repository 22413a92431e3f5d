"""Data quality checks for the source and stage tables."""
