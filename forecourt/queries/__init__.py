"""Predefined queries. Each takes a SparkSession and a directory of Parquet extracts and returns a DataFrame.

No existing warehouse is required. Queries that write tables use a temporary warehouse in the cluster's
scratch space, loaded by the same code as a permanent one. Each module has a companion ``_sql`` module
with equivalent DuckDB SQL, which the tests use to compute expected results.
"""
