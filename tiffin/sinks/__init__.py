"""Outputs: stage tables as Parquet, declared database layouts and their checks, JDBC writes."""
