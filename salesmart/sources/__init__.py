"""Sources: stored Parquet tables, the landing zone, CSV files and databases."""
