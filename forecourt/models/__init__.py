"""Warehouse tables and views, each defined as a function that takes DataFrames and returns a DataFrame."""
