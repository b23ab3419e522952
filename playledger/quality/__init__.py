"""Data quality checks: declared column checks, business rules and feed validation."""
