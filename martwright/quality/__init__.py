"""Data quality audits for issues that would silently distort the marts."""
