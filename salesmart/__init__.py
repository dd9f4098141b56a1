"""Retail sales analytics on Spark.

The package turns a landing zone of till-export CSV files and a stored sales
fact into validated, enriched and aggregated marts.  Every public function is a
composition of DataFrame operations: sources give DataFrames, operators map
DataFrames to DataFrames, sinks write them, and ``plans`` wires them into the
named queries and jobs a data team runs.

Sub-packages:

* ``functions`` – column expressions (money rounding, month keys, CSV fields).
* ``sources``   – reading stored tables, the landing zone and databases.
* ``sinks``     – writing CSV, partitioned Parquet and database tables.
* ``operators`` – joins, marts, validation, ledger, conformance, encryption.
* ``plans``     – named queries and end-to-end jobs, each ``(spark, folder)``.
* ``streaming`` – Structured Streaming versions of the marts and the loader.
"""

__version__ = "0.1.0"
