"""Default parameters and shared helpers for the predefined queries.

The dates are fixed so that results for a given extract are reproducible regardless of the run date.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.catalog import DerivedTables
from forecourt.quality.evaluation import QualityError
from forecourt.session import warn_if_skew_undetectable
from forecourt.sources.extracts import ParquetSource

log = logging.getLogger(__name__)

BUSINESS_DAY = date(2025, 12, 20)
EARLIER_LOAD = datetime(2025, 7, 1)
RECENT_LOAD = datetime(2025, 12, 1)
SNAPSHOT_TIMES = (datetime(2024, 1, 1), datetime(2025, 1, 1), datetime(2026, 1, 1))
FIRST_SCORED_DAY = date(2025, 1, 1)
FIRST_FORECAST_MONTH = date(2025, 6, 1)


def derive_tables(spark: SparkSession, source_dir: str) -> DerivedTables:
    """Return all warehouse tables, computed on demand from a directory of extracts."""
    warn_if_skew_undetectable(spark)
    return DerivedTables(ParquetSource(spark, source_dir))


def priced_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the sales fact table, without geography columns, from a directory of extracts."""
    return derive_tables(spark, source_dir).without_geography()["fact_sales"]


def report_failure(error: QualityError, strict: bool) -> None:
    """Raise the data quality error if ``strict`` is set; otherwise log it."""
    if strict:
        raise error
    log.error("%s", error)
