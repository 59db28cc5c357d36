"""Inputs and outputs: Parquet input folders, header CSV files and the versioned table store."""
