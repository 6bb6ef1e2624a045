"""Audits and drill-down queries for investigating their findings. An audit passes if it returns no rows.

Each ``audit_`` query also publishes its result as the view ``global_temp.<query name>``. The view is visible
to every session in the Spark application, and each read reflects the current extract files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import discrepancies
from forecourt.models.audits import audited_columns, monthly_revenue
from forecourt.models.catalog import MODELS, DerivedTables
from forecourt.models.marts import sales_volume
from forecourt.quality.evaluation import QualityError
from forecourt.queries.defaults import EARLIER_LOAD, derive_tables, report_failure
from forecourt.session import warn_if_skew_undetectable
from forecourt.settings import DEFAULTS
from forecourt.sources.extracts import ParquetSource, SourceAsOf
from forecourt.sources.schemas import ENTITIES
from forecourt.storage.scratch import materialize
from forecourt.storage.views import (
    GLOBAL_TEMP_DATABASE,
    parquet_relation_sql,
    publish_view,
)


def audit_orphan_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales with a null or unmatched customer ID."""
    return _read_audit_view(spark, source_dir, "audit_orphan_customer")


def audit_orphan_dealership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales with a null or unmatched dealership ID."""
    return _read_audit_view(spark, source_dir, "audit_orphan_dealership")


def audit_orphan_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales with a null or unmatched vehicle ID."""
    return _read_audit_view(spark, source_dir, "audit_orphan_vehicle")


def audit_orphan_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales with a null or unmatched seller ID."""
    return _read_audit_view(spark, source_dir, "audit_orphan_seller")


def audit_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer counts that differ between the billing control table and the warehouse."""
    return _read_audit_view(spark, source_dir, "audit_customer_counts")


def audit_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total sales count and amount if either differs from the purchase list."""
    return _read_audit_view(spark, source_dir, "audit_sales_totals")


def audit_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers whose spend differs from the total reported by billing."""
    return _read_audit_view(spark, source_dir, "audit_customer_spend")


def audit_vehicle_max_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return vehicle names that are missing from the purchase list or have a different maximum amount there."""
    return _read_audit_view(spark, source_dir, "audit_vehicle_max_price")


def reconcile_monthly_revenue(
    spark: SparkSession,
    source_dir: str,
    *,
    published: datetime = EARLIER_LOAD,
    strict: bool = False,
) -> DataFrame:
    """Return months where the revenue summary as of ``published`` no longer matches the sales fact table.

    Any mismatch is logged as a failure, or raised as `QualityError` if ``strict`` is set.
    """
    tables = derive_tables(spark, source_dir)
    sales_snapshot = DerivedTables(SourceAsOf(tables, published))["silver_sales"]
    summary = sales_snapshot.groupBy("month").agg(*sales_volume())
    mismatches = materialize(
        monthly_revenue(tables["silver_sales"], summary, DEFAULTS.tolerance)
    )
    if month_count := mismatches.count():
        report_failure(
            QualityError(
                f"The monthly summary disagrees with the sales in {month_count} months"
            ),
            strict,
        )
    return mismatches


def reconcile_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return months where warehouse sales do not match the purchase list."""
    tables = derive_tables(spark, source_dir)
    return discrepancies.sales_by_month(tables["silver_sales"], tables["purchase_list"])


def reconcile_sales_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales that differ between the warehouse and the purchase list, with the type of mismatch."""
    tables = derive_tables(spark, source_dir)
    return discrepancies.sales_by_id(tables["silver_sales"], tables["purchase_list"])


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer IDs that likely belong to the same buyer, to explain customer count mismatches."""
    return discrepancies.resolve_customer_identities(
        derive_tables(spark, source_dir)["customers"]
    )


def _read_audit_view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    def source_sql(table: str) -> str:
        return parquet_relation_sql(ParquetSource(spark, source_dir).path_of(table))

    warn_if_skew_undetectable(spark)
    silver_sql = {
        entity.silver: audited_columns(entity, source_sql(entity.source))
        for entity in ENTITIES
    }
    view = f"{GLOBAL_TEMP_DATABASE}.{name}"
    publish_view(
        spark,
        view,
        MODELS[name].statement(
            lambda table: silver_sql.get(table) or source_sql(table)
        ),
    )
    return spark.table(view)
