"""Initial loads into an empty warehouse, each returning a report of its results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import loads, snapshots
from forecourt.plans.backfill import backfill_sales
from forecourt.plans.inventory import build_inventory
from forecourt.plans.run import RunContext
from forecourt.plans.stages import StageFailedError
from forecourt.plans.warehouse import BAND_HISTORY, Warehouse
from forecourt.queries.defaults import BUSINESS_DAY, report_failure
from forecourt.sources.extracts import ParquetSource


def build_warehouse(
    spark: SparkSession, source_dir: str, *, today: date = BUSINESS_DAY
) -> DataFrame:
    """Build every layer and list the published tables and views with their row counts and revenue."""
    warehouse = Warehouse.temporary(spark)
    results = loads.build(
        ParquetSource(spark, source_dir), warehouse, RunContext(today=today)
    )
    return build_inventory(warehouse, results)


def daily_load(
    spark: SparkSession,
    source_dir: str,
    *,
    today: date = BUSINESS_DAY,
    strict: bool = False
) -> DataFrame:
    """Run the daily load and return each stage's status: passed, failed or skipped.

    A stage failure is logged, or raised as `StageFailedError` if ``strict`` is set.
    """
    try:
        outcome = loads.daily_load(
            ParquetSource(spark, source_dir),
            Warehouse.temporary(spark),
            RunContext(today=today),
        )
    except StageFailedError as error:
        report_failure(error, strict)
        outcome = error.outcome
    return outcome.to_frame(spark)


def snapshot_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of the price bands, adding a version whenever a price bound changes."""
    history = Warehouse.temporary(spark).table(BAND_HISTORY)
    snapshots.snapshot_price_bands(
        history, ParquetSource(spark, source_dir)["price_bands"]
    )
    return history.read()


def backfill_sales_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill silver sales in quarterly batches by arrival time, and report what each batch read and changed."""
    return backfill_sales(
        ParquetSource(spark, source_dir), Warehouse.temporary(spark), RunContext()
    )
