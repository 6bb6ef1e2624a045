"""Drift detection between incrementally loaded tables and their source, to decide when a full refresh is needed."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.analytics.timeliness import change_times
from forecourt.frames import TableProvider, from_records
from forecourt.functions.times import MIN_TIMESTAMP, timestamp_ntz_lit
from forecourt.operators.joins import lookup_join
from forecourt.settings import DEFAULTS
from forecourt.sources.schemas import SOURCE_TABLES

# Sales columns that reports depend on. Changes to other columns do not count as restatements.
REPORTED_COLUMNS = ("amount_paid", "list_price", "segment", "region", "month")


def find_missed_rows(
    source: TableProvider,
    last_load: datetime | date,
    lookback: timedelta = DEFAULTS.lookback,
) -> DataFrame:
    """Find entities that an incremental load leaves ``missing`` or ``stale`` after a full load at ``last_load``.

    These are late-arriving records: the latest version arrived after the full load but was modified before the
    table's ``load_limit`` (the high-water mark minus the lookback).
    """
    was_loaded = F.col("arrived_at") < timestamp_ntz_lit(last_load)
    versions = change_times(source).withColumn(
        "stored", F.when(was_loaded, F.col("modified_at"))
    )
    watermarks = dict(versions.groupBy("table_name").agg(F.max("stored")).collect())
    cutoffs = from_records(
        versions.sparkSession,
        [
            {
                "table_name": name,
                "load_limit": (watermarks.get(name) or MIN_TIMESTAMP) - lookback,
            }
            for name in SOURCE_TABLES
        ],
        "table_name string, load_limit timestamp_ntz",
    )
    latest_versions = versions.groupBy("table_name", "id").agg(
        F.max("stored").alias("stored_modified_at"),
        F.max("modified_at").alias("source_modified_at"),
    )
    stored_modified_at = F.col("stored_modified_at")
    source_modified_at = F.col("source_modified_at")
    problem = F.when(stored_modified_at.isNull(), "missing").when(
        stored_modified_at < source_modified_at, "stale"
    )
    return (
        lookup_join(latest_versions.where(problem.isNotNull()), cutoffs, "table_name")
        .where(source_modified_at < F.col("load_limit"))
        .select(
            "table_name",
            "id",
            problem.alias("problem"),
            stored_modified_at,
            source_modified_at,
            "load_limit",
        )
    )


def find_restated_sales(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Find sales ``added`` or ``restated`` by a rebuild of the fact table, with their old and new values."""
    values = F.struct(*REPORTED_COLUMNS)
    old = old_fact.select("sale_id", values.alias("old"))
    new = new_fact.select("sale_id", values.alias("new"))
    joined = new.join(old, "sale_id", "left")
    return joined.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "sale_id",
        F.when(F.isnull("old"), "added").otherwise("restated").alias("change"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in REPORTED_COLUMNS
            for side in ("old", "new")
        ),
    )
