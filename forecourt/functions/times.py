"""Column expressions for timezone-naive local timestamps, which must never undergo time zone conversion."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.frames import ColumnOrName, as_column

# Default for null modification timestamps, and the high-water mark of an empty table.
MIN_TIMESTAMP = datetime(1900, 1, 1)


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as midnight.

    Casts from a string because ``lit(value)`` would interpret the value in the system time zone.
    """
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def modified_at(
    created: ColumnOrName = "created_at", updated: ColumnOrName = "updated_at"
) -> Column:
    """Return the later of the created and updated timestamps, treating null as `MIN_TIMESTAMP`."""
    min_timestamp = timestamp_ntz_lit(MIN_TIMESTAMP)
    return F.greatest(
        F.coalesce(created, min_timestamp), F.coalesce(updated, min_timestamp)
    )


def month_key(timestamp: ColumnOrName) -> Column:
    """Format the year and month as a sortable string, such as ``2024-03``."""
    return F.date_format(as_column(timestamp).cast("date"), "yyyy-MM")
