"""Data quality and lateness metrics for incoming sales, computed before cleaning can mask any issues."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import modified_at
from forecourt.settings import DEFAULTS
from forecourt.sources.schemas import SALES
from forecourt.storage.table import Table
from forecourt.streaming.arrivals import StreamJob

LOAD_INTERVAL = timedelta(days=1)


def arrival_checks(
    stream: DataFrame, target: Table, lookback: timedelta = DEFAULTS.lookback
) -> StreamJob:
    """Build a job that upserts `arrival_counts` into ``target``.

    Spark keeps the running counts as state, one row per day, and emits the days updated by each batch.
    The counts are totals rather than increments, so the upsert is idempotent.
    """
    return StreamJob(
        arrival_counts(stream, lookback),
        lambda batch: target.upsert(batch, ["arrived_on"]),
    )


def arrival_counts(
    raw_sales: DataFrame, lookback: timedelta = DEFAULTS.lookback
) -> DataFrame:
    """Count raw rows and failures of each quality check per arrival date. Also works on batch DataFrames.

    A row is late if its arrival delay exceeds the load interval plus the lookback, so a daily load may miss it.
    """
    checks = {
        "null_ids": F.isnull(SALES.key),
        "null_references": F.greatest(
            *(F.isnull(parent.key) for parent in SALES.parents)
        ),
        "bad_amounts": F.isnull("amount_paid") | (F.col("amount_paid") <= 0),
        "backward_times": F.col("updated_at") < F.col("created_at"),
        "late_rows": F.col("arrived_at")
        > modified_at() + F.lit(LOAD_INTERVAL + lookback),
    }
    return raw_sales.groupBy(F.col("arrived_at").cast("date").alias("arrived_on")).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items())
    )
