"""Data quality checks on the inputs, to run before relying on exports or aggregates."""
