"""Readers and writers for input tables, CSV, year-partitioned Parquet and the catalog."""
