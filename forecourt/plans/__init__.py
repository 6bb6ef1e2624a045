"""Batch jobs that load a warehouse and record their run history."""
