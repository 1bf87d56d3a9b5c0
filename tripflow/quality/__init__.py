"""Data quality checks, metrics and repairs for provider data."""
