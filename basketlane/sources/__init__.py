"""Readers for raw inputs: Parquet raw tables, headed CSV exports and feed files."""
