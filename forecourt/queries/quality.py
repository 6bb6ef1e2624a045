"""Data quality reports for each layer, and queries for the rows that fail checks.

Each ``checks_`` query runs a layer's checks, writes the report and reads it back from storage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics import timeliness
from forecourt.frames import TableProvider, union_all
from forecourt.models import marts
from forecourt.models.catalog import FACT
from forecourt.plans.records import RunRecord
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import Warehouse
from forecourt.quality import suites
from forecourt.quality.checks import (
    Check,
    find_row_violations,
    accepted_values_from_lookup,
    relationships,
    unique,
    unique_combination,
)
from forecourt.quality.evaluation import QualityError
from forecourt.quality.gate import blocking_warnings, list_warnings
from forecourt.queries.defaults import (
    BUSINESS_DAY,
    derive_tables,
    priced_sales,
    report_failure,
)
from forecourt.settings import DEFAULTS
from forecourt.sources.schemas import ENTITIES, SALES

_REPORT_COLUMNS = ("table_name", "column_name", "rule", "failures", "status")


def checks_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate primary keys, foreign keys and monetary amounts in the bronze tables."""
    return _run_stage_checks(
        spark, "ingest", suites.bronze_checks(), derive_tables(spark, source_dir)
    ).select(*_REPORT_COLUMNS)


def checks_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the manually maintained lookup tables."""
    return _run_stage_checks(
        spark, "lookups", suites.lookup_checks(), derive_tables(spark, source_dir)
    ).select(*_REPORT_COLUMNS)


def checks_silver(
    spark: SparkSession, source_dir: str, *, today: date = BUSINESS_DAY
) -> DataFrame:
    """Validate primary keys, foreign keys, required values, monetary amounts and dates in the silver tables."""
    return _run_stage_checks(
        spark, "silver", suites.silver_checks(today), derive_tables(spark, source_dir)
    ).select(*_REPORT_COLUMNS)


def checks_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the dimension keys and the fact table's foreign keys, amounts and discounts."""
    tables = derive_tables(spark, source_dir).sharing(*FACT.inputs[1:])
    return _run_stage_checks(spark, "star", suites.star_checks(), tables).select(
        *_REPORT_COLUMNS
    )


def checks_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the grain, required values and ratio bounds of the marts."""
    tables = (
        derive_tables(spark, source_dir)
        .without_geography()
        .sharing("fact_sales", columns=marts.FACT_COLUMNS)
    )
    return _run_stage_checks(spark, "marts", suites.mart_checks(), tables).select(
        *_REPORT_COLUMNS
    )


def checks_audits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the audits: fail on orphaned sales and warn on mismatches with the control tables."""
    report = _run_stage_checks(
        spark,
        "audits",
        suites.audit_checks(),
        derive_tables(spark, source_dir).sharing("silver_sales"),
    )
    return report.select(
        F.col("table_name").alias("audit"), "severity", "failures", "status"
    )


def warning_gate(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the bronze and audit checks and return their warnings, flagging those that block the run.

    Blocking warnings are logged by name or, if ``strict`` is set, raised as `QualityError`.
    """
    run_record = RunRecord(Warehouse.temporary(spark), RunContext())
    checks_by_stage = {
        "ingest": suites.bronze_checks(),
        "audits": suites.audit_checks(),
    }
    run_record.check(
        checks_by_stage, derive_tables(spark, source_dir).sharing("silver_sales")
    )
    if blocking_checks := blocking_warnings(
        run_record.report(), DEFAULTS.known_warnings
    ):
        report_failure(
            QualityError(f"Unexpected warnings: {', '.join(blocking_checks)}"), strict
        )
    return list_warnings(run_record.report(), DEFAULTS.known_warnings)


def check_sale_rows(
    spark: SparkSession, source_dir: str, *, today: date = BUSINESS_DAY
) -> DataFrame:
    """Return sales with missing values, invalid amounts or invalid dates, one row per sale and violated rule."""
    row_checks = [
        check
        for check in suites.silver_checks(today)
        if check.table == SALES.silver and not check.by
    ]
    return find_row_violations(
        derive_tables(spark, source_dir)[SALES.silver], row_checks, SALES.key
    )


def check_unique_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate primary keys in the source tables, with their row counts."""
    tables = derive_tables(spark, source_dir)
    return union_all(
        unique(entity.source, entity.key)
        .violations(tables)
        .select(
            F.lit(entity.source).alias("table_name"),
            F.col(entity.key).alias("id"),
            "row_count",
        )
        for entity in ENTITIES
    )


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate sales: the same vehicle, dealership, customer and timestamp under multiple sale IDs."""
    check = unique_combination(
        SALES.silver, ["vehicle_id", "dealership_id", "customer_id", "sold_at"]
    )
    return check.violations(derive_tables(spark, source_dir)).withColumnRenamed(
        "row_count", "sales_count"
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return vehicle types and state codes that are in use but missing from the lookup tables."""
    tables = derive_tables(spark, source_dir)
    checks = (
        accepted_values_from_lookup(
            "silver_vehicles", "vehicle_type", "type_synonyms", "source_type"
        ),
        accepted_values_from_lookup(
            "silver_states", "state_code", "state_regions", "state_code"
        ),
    )
    return union_all(
        check.violations(tables).select(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("value"),
            "row_count",
        )
        for check in checks
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return silver rows with a foreign key that has no match in the parent table."""
    tables = derive_tables(spark, source_dir)
    return union_all(
        relationships(child.silver, parent.key, parent.silver)
        .violations(tables)
        .select(
            F.lit(child.source).alias("table_name"),
            F.col(child.key).alias("id"),
            F.lit(parent.key).alias("column_name"),
            F.col(parent.key).alias("missing_id"),
        )
        for child in ENTITIES
        for parent in child.parents
    )


def check_discount_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales with an out-of-range discount rate, checking inclusive and exclusive ``bounds`` separately."""
    violation_labels = [
        F.when(suites.discount_range("fact_sales", inclusive=inclusive).suspects, label)
        for label, inclusive in (("inclusive", True), ("exclusive", False))
    ]
    out_of_range_df = priced_sales(spark, source_dir).where(
        F.coalesce(*violation_labels).isNotNull()
    )
    return out_of_range_df.select(
        F.explode(F.array_compact(F.array(*violation_labels))).alias("bounds"),
        "sale_id",
        "discount_rate",
    )


def source_freshness(
    spark: SparkSession, source_dir: str, *, today: date = BUSINESS_DAY
) -> DataFrame:
    """Report each source table's latest arrival and whether future-dated rows stall its incremental loads."""
    return timeliness.source_freshness(derive_tables(spark, source_dir), today)


def lookback_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the row versions that daily loads would miss, per source table and lookback window."""
    return timeliness.lookback_coverage(derive_tables(spark, source_dir))


def _run_stage_checks(
    spark: SparkSession, stage: str, checks: Sequence[Check], tables: TableProvider
) -> DataFrame:
    run_record = RunRecord(Warehouse.temporary(spark), RunContext())
    run_record.check({stage: checks}, tables)
    return run_record.report()
