"""Sinks: CSV, partitioned Parquet, the quarantine area and databases."""
