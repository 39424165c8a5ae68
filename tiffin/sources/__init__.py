"""Inputs: raw Parquet exports, CSV exports bound by position, CSV members of zip archives."""
