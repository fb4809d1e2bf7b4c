"""Constraint checks and data quality reports for the source data."""
