"""Forecourt: a sales data warehouse for a dealership network, built on Spark."""

__version__ = "0.1.0"
