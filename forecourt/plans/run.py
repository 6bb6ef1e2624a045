"""Run context and the metadata columns that link stored rows to a run."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_METADATA_COLUMNS = ("_processed_at", "_run_id")


def utc_now() -> datetime:
    """Return the current time in UTC, the time zone used for all run metadata."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class RunContext:
    """The context of one run attempt.

    Attributes:
        run_id: The run identifier, shared by retries of the same run.
        today: The business date used to validate sale dates.
        full_refresh: Whether to rebuild incremental tables from their full input, ignoring existing rows.
        started_at: The start time of this attempt.
        refreshed: Tables to fully refresh even when ``full_refresh`` is false.
    """

    run_id: str = field(default_factory=lambda: uuid4().hex)
    today: date = field(default_factory=date.today)
    full_refresh: bool = False
    started_at: datetime = field(default_factory=utc_now)
    refreshed: frozenset[str] = frozenset()

    def rebuilds(self, table: str) -> bool:
        """Return whether this run fully refreshes the table."""
        return self.full_refresh or table in self.refreshed

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the processing time and run ID columns before a write."""
        return df.withColumns(
            {"_processed_at": F.lit(self.started_at), "_run_id": F.lit(self.run_id)}
        )

    def own_rows(self) -> Column:
        """Return a predicate matching rows with this attempt's run metadata."""
        return (F.col("_run_id") == self.run_id) & (
            F.col("_processed_at") == F.lit(self.started_at)
        )


def drop_run_metadata(df: DataFrame) -> DataFrame:
    """Drop the run metadata columns, leaving only business columns."""
    return df.drop(*RUN_METADATA_COLUMNS)
