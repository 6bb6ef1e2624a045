"""Row selection for incremental loads.

The high-water mark is tracked per table, not per key. This keeps loads cheap but has two limitations:
late-arriving rows outside the lookback window are never loaded, and a stored row with a future timestamp
causes normally dated rows to be skipped. A full refresh fixes both.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import MIN_TIMESTAMP, timestamp_ntz_lit, modified_at


def load_limit(high_water_mark: datetime | None, lookback: timedelta) -> datetime:
    """Return the earliest change time for the next load. An empty table has no high-water mark and loads all rows."""
    return (high_water_mark or MIN_TIMESTAMP) - lookback


def modified_since(
    df: DataFrame,
    cutoff: datetime,
    created_col: str = "created_at",
    updated_col: str = "updated_at",
) -> DataFrame:
    """Return the rows created or updated at or after ``cutoff``."""
    cutoff_lit = timestamp_ntz_lit(cutoff)
    if cutoff <= MIN_TIMESTAMP:
        return df.where(modified_at(created_col, updated_col) >= cutoff_lit)
    # Null timestamps cannot match this cutoff, so use plain comparisons, which allow predicate pushdown.
    return df.where(
        (F.col(created_col) >= cutoff_lit) | (F.col(updated_col) >= cutoff_lit)
    )
