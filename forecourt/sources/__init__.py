"""Data sources for raw tables: Parquet extracts, a relational database and manually maintained CSV files.

Each source maps table names to DataFrames, so sources can be combined with ``collections.ChainMap``.
"""
