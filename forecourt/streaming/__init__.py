"""Streaming jobs that update tables as extract files arrive.

Progress is tracked by the stream's checkpoint instead of a high-water mark, so late rows are never dropped. Every
job produces the same result regardless of row order and batching, and replaying a batch is idempotent.
"""
