"""Queries that replay successive loads to show the warehouse state after incremental loading.

An extract records each row's arrival time, so it can be read as of any ``earlier`` timestamp. A replay
loads that state first and then the full extract, exactly as two scheduled runs would have.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics import ageing, drift
from forecourt.frames import TableProvider, union_all
from forecourt.functions.money import TOTAL_TYPE
from forecourt.models import silver
from forecourt.models.catalog import MARTS, MODELS, DerivedTables
from forecourt.plans import loads, snapshots
from forecourt.plans.ingest import EXTRACTED_TABLES, ingest
from forecourt.plans.inventory import REVENUE_COLUMNS, profile_tables
from forecourt.plans.publishing import ALL_TABLES
from forecourt.plans.quarantine import load_with_quarantine
from forecourt.plans.records import RunRecord
from forecourt.plans.run import RunContext, drop_run_metadata
from forecourt.plans.warehouse import (
    CUSTOMER_HISTORY,
    HELD_SALES,
    LAYERS,
    RELEASED_SALES,
    Warehouse,
)
from forecourt.quality.gate import find_regressions
from forecourt.quality.suites import bronze_checks
from forecourt.queries.defaults import (
    BUSINESS_DAY,
    EARLIER_LOAD,
    RECENT_LOAD,
    SNAPSHOT_TIMES,
    derive_tables,
)
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources.extracts import ParquetSource, SourceAsOf
from forecourt.storage.scratch import COMPACT_CODEC
from forecourt.storage.table import SchemaMismatchError

log = logging.getLogger(__name__)


def ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the source and control tables twice, then profile the stored tables."""
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    ingest(source, warehouse, RunContext("run-1"))
    ingest(source, warehouse, RunContext("run-2"))
    return profile_tables(warehouse, EXTRACTED_TABLES)


def run_log(
    spark: SparkSession, source_dir: str, *, earlier: datetime = EARLIER_LOAD
) -> DataFrame:
    """Return the run log after two runs of the bronze checks."""
    warehouse = Warehouse.temporary(spark)
    _check_twice(warehouse, derive_tables(spark, source_dir), earlier)
    return warehouse["run_log"]


def check_regressions(
    spark: SparkSession, source_dir: str, *, earlier: datetime = EARLIER_LOAD
) -> DataFrame:
    """Return the bronze checks whose failure rate increased between two runs."""
    return find_regressions(
        *_check_twice(
            Warehouse.temporary(spark), derive_tables(spark, source_dir), earlier
        )
    )


def incremental_silver_sales(
    spark: SparkSession, source_dir: str, *, earlier: datetime = EARLIER_LOAD
) -> DataFrame:
    """Return silver sales after an initial and an incremental load. Late rows outside the lookback are missed."""
    return drop_run_metadata(
        _load_twice(spark, derive_tables(spark, source_dir), "silver_sales", earlier)[
            "silver_sales"
        ]
    )


def incremental_fact_sales(
    spark: SparkSession, source_dir: str, *, earlier: datetime = EARLIER_LOAD
) -> DataFrame:
    """Return the fact table after an initial and an incremental load.

    Unchanged sales keep the price and geography from the initial load.
    """
    return drop_run_metadata(
        _load_twice(spark, derive_tables(spark, source_dir), "fact_sales", earlier)[
            "fact_sales"
        ]
    )


def fact_full_refresh(
    spark: SparkSession, source_dir: str, *, earlier: datetime = EARLIER_LOAD
) -> DataFrame:
    """Return the sales that a full refresh adds or restates in an incrementally loaded fact table."""
    tables = derive_tables(spark, source_dir).sharing(
        "silver_sales", compression=COMPACT_CODEC
    )
    warehouse = _load_twice(spark, tables, "fact_sales", earlier)
    incremental_df = warehouse["fact_sales"]
    warehouse.load("fact_sales", RunContext("run-3", full_refresh=True), tables)
    return drift.find_restated_sales(incremental_df, warehouse["fact_sales"])


def watermark_missed_rows(
    spark: SparkSession, source_dir: str, *, earlier: datetime = EARLIER_LOAD
) -> DataFrame:
    """Return the records that an incremental load would leave missing or stale, across all source tables."""
    return drift.find_missed_rows(ParquetSource(spark, source_dir), earlier)


def warehouse_second_run(
    spark: SparkSession,
    source_dir: str,
    *,
    earlier: datetime = EARLIER_LOAD,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Return the seller mart after a full warehouse build followed by an incremental load."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_warehouse_as_of(spark, source, earlier)
    loads.build(source, warehouse, RunContext("run-2", today))
    return drop_run_metadata(warehouse["mart_sales_by_seller"])


def refresh_sales_and_dependants(
    spark: SparkSession, source_dir: str, *, earlier: datetime = EARLIER_LOAD
) -> DataFrame:
    """Return the product mix after a sales-only refresh. Vehicles and price bands remain as of ``earlier``."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_warehouse_as_of(spark, source, earlier)
    loads.refresh(source, warehouse, RunContext("run-2"), ["vehicle_sales"])
    return drop_run_metadata(warehouse["mart_product_mix"])


def incremental_marts(
    spark: SparkSession,
    source_dir: str,
    *,
    earlier: datetime = RECENT_LOAD,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Return all marts after overwriting only their changed months, with a ``rewritten`` flag on each row."""
    source = ParquetSource(spark, source_dir)
    second_run = RunContext("run-2", today)
    warehouse = build_warehouse_as_of(
        spark, source, earlier, Settings(incremental_marts=True)
    )
    loads.build(source, warehouse, second_run)
    marts_df = union_all(
        (
            warehouse[mart.name].select(F.lit(mart.name).alias("mart"), "*")
            for mart in MARTS
        ),
        pad=True,
    )
    return drop_run_metadata(marts_df.withColumn("rewritten", second_run.own_rows()))


def rebuild_after_schema_change(
    spark: SparkSession,
    source_dir: str,
    *,
    earlier: datetime = EARLIER_LOAD,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Return the fact table after adding ``arrived_at`` to the sales schema.

    Replays a load that fails on the schema mismatch, a rebuild, and then a normal incremental load.
    """
    source = ParquetSource(spark, source_dir)
    warehouse = build_warehouse_as_of(
        spark, source, earlier, Settings(extra_sales_columns=("arrived_at",))
    )
    try:
        loads.build(source, warehouse, RunContext("run-2", today))
    except SchemaMismatchError as exc:
        log.warning("%s", exc)
        loads.rebuild(source, warehouse, RunContext("run-2", today), ["silver_sales"])
    for name in ("silver_sales", "fact_sales"):
        warehouse.load(name, RunContext("run-3", today))
    return drop_run_metadata(warehouse["fact_sales"])


def query_warehouse_by_name(
    spark: SparkSession,
    source_dir: str,
    *,
    earlier: datetime = EARLIER_LOAD,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Query row counts and revenue of the gold and audit views from a separate session after each of two runs."""
    source = ParquetSource(spark, source_dir)
    reader_session = spark.newSession()
    warehouse = build_warehouse_as_of(spark, source, earlier)
    summary_sql = " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
            CAST(sum({REVENUE_COLUMNS.get(name, "NULL")}) AS {TOTAL_TYPE}) AS amount
        FROM {warehouse.view_name(name)}"""
        for layer in ("gold", "audit")
        for name in LAYERS[layer]
    )

    def collect_summary(run_no: int) -> DataFrame:
        return spark.createDataFrame(reader_session.sql(summary_sql).toArrow()).select(
            F.lit(run_no).alias("run_no"), "*"
        )

    first_summary_df = collect_summary(1)
    # Skip republishing the audits: the views from the first run reflect changes to their input tables.
    loads.build(
        source,
        warehouse,
        RunContext("run-2", today),
        set(ALL_TABLES) - set(LAYERS["audit"]),
    )
    return first_summary_df.union(collect_summary(2))


def quarantine_bad_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    earlier: datetime = EARLIER_LOAD,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Return sales quarantined by either of two loads, with each load's failure reasons and the release status."""
    tables = derive_tables(spark, source_dir)
    initial_warehouse = Warehouse.temporary(spark)
    load_with_quarantine(
        DerivedTables(SourceAsOf(tables, earlier)),
        initial_warehouse,
        RunContext("run-1", today),
    )
    warehouse = Warehouse.reopened(initial_warehouse)
    load_with_quarantine(tables, warehouse, RunContext("run-2", today))
    return union_all(
        [warehouse[HELD_SALES], warehouse[RELEASED_SALES]], pad=True
    ).select(
        "sale_id",
        F.when(F.isnull("reasons"), "released").otherwise("held").alias("status"),
        F.when(F.col("held_by") == "run-1", F.col("first_reasons")).alias(
            "first_reasons"
        ),
        "reasons",
        "month",
        "amount_paid",
    )


def quarantine_ageing(
    spark: SparkSession,
    source_dir: str,
    *,
    earlier: Sequence[datetime] = (EARLIER_LOAD, RECENT_LOAD),
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Report time in quarantine and affected revenue by failure reason, after the earlier loads and today's load."""
    tables = derive_tables(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    extracts = [
        (load_time, DerivedTables(SourceAsOf(tables, load_time)))
        for load_time in earlier
    ]
    for load_time, extract in [*extracts, (datetime.combine(today, time()), tables)]:
        load_with_quarantine(
            extract,
            warehouse,
            RunContext(today=today, started_at=load_time.replace(tzinfo=UTC)),
        )
    return ageing.quarantine_ageing(
        warehouse[HELD_SALES], warehouse[RELEASED_SALES], today
    )


def snapshot_customers(
    spark: SparkSession, source_dir: str, *, times: Sequence[datetime] = SNAPSHOT_TIMES
) -> DataFrame:
    """Return the SCD type 2 history of customer address and dealership. The last snapshot reads the full extract."""
    source = derive_tables(spark, source_dir)
    history_table = Warehouse.temporary(spark).table(CUSTOMER_HISTORY)
    for snapshot_time in times:
        extract = (
            source if snapshot_time == times[-1] else SourceAsOf(source, snapshot_time)
        )
        snapshots.snapshot_customers(
            history_table, silver.customers(extract["customers"]), snapshot_time
        )
    return history_table.read().drop("version_id")


def build_warehouse_as_of(
    spark: SparkSession,
    source: TableProvider,
    moment: datetime,
    settings: Settings = DEFAULTS,
) -> Warehouse:
    """Build a full temporary warehouse from the source as of ``moment``, then reopen it with ``settings``."""
    initial_warehouse = Warehouse.temporary(spark)
    loads.build(
        SourceAsOf(source, moment),
        initial_warehouse,
        RunContext("run-1", moment.date()),
    )
    return Warehouse.reopened(initial_warehouse, settings)


def _load_twice(
    spark: SparkSession, tables: DerivedTables, name: str, earlier: datetime
) -> Warehouse:
    # Materialize the lookup tables first so Spark knows their size before it shuffles the sales for the join.
    warehouse = Warehouse.temporary(spark)
    lookup_names = MODELS[name].inputs[1:]
    for run_id, extract in (
        ("run-1", DerivedTables(SourceAsOf(tables, earlier))),
        ("run-2", tables),
    ):
        warehouse.load(
            name,
            RunContext(run_id),
            extract.sharing(*lookup_names, compression=COMPACT_CODEC),
        )
    return warehouse


def _check_twice(
    warehouse: Warehouse, source: TableProvider, earlier: datetime
) -> list[DataFrame]:
    reports = []
    for run_id, extract in (("run-1", SourceAsOf(source, earlier)), ("run-2", source)):
        with RunRecord(warehouse, RunContext(run_id)) as run_record:
            run_record.check({"ingest": bronze_checks()}, extract)
        reports.append(run_record.report())
    return reports
