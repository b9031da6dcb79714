"""Readers and writers: lake tables, CSV, Parquet, landing and catalog."""
