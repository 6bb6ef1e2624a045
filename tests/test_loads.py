"""End-to-end load tests on a small dealership network, covering writes, unchanged tables and run logs."""

from datetime import datetime, timedelta
from decimal import Decimal
from shutil import copytree

import pytest
from forecourt.models.catalog import MARTS, Audit, model_names
from forecourt.plans import loads
from forecourt.plans.backfill import backfill_sales
from forecourt.plans.inventory import build_inventory
from forecourt.plans.publishing import ALL_TABLES, publish, with_downstream_tables
from forecourt.plans.run import RunContext, drop_run_metadata
from forecourt.plans.stages import StageFailedError
from forecourt.plans.warehouse import LAYERS, Warehouse
from forecourt.quality.evaluation import QualityError
from forecourt.settings import Settings
from forecourt.storage.table import SchemaMismatchError, Table
from tests.comparison import sorted_rows
from tests.samples import (
    FIRST_SALE,
    LAST_SALE,
    START,
    TODAY,
    make_source_tables,
    sale,
    version,
)

MARCH, APRIL, JULY = (datetime(2025, month, 1) for month in (3, 4, 7))


@pytest.fixture(scope="module")
def first_load(spark, frame, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("first")
    return warehouse_dir, loads.daily_load(
        make_source_tables(frame),
        Warehouse(spark, str(warehouse_dir)),
        RunContext("first", TODAY),
    )


@pytest.fixture
def warehouse(spark, first_load, tmp_path):
    """Return an isolated copy of the warehouse after the initial load."""
    return Warehouse(spark, str(copytree(first_load[0], tmp_path, dirs_exist_ok=True)))


def get_table_versions(warehouse):
    return {
        name: warehouse.table(name).version().number
        for name in ALL_TABLES
        if name not in LAYERS["audit"]
    }


def test_clean_data_passes_every_stage(spark, first_load, warehouse):
    assert sorted_rows(first_load[1].to_frame(spark)) == [
        (1, "ingest", "ok", 18, 0, 0, 0),
        (2, "lookups", "ok", 5, 0, 0, 0),
        (3, "snapshot", "ok", 2, 0, 0, 0),
        (4, "silver", "ok", 14, 50, 0, 0),
        (5, "star", "ok", 18, 55, 0, 0),
        (6, "marts", "ok", 12, 26, 0, 0),
        (7, "revenue_check", "ok", 0, 1, 0, 0),
        (8, "audits", "ok", 0, 8, 0, 0),
        (9, "gate", "ok", 0, 1, 0, 0),
    ]
    assert sorted_rows(warehouse["run_log"], "event", "steps", "errors") == [
        ("end", 141, 0),
        ("start", None, None),
    ]
    assert warehouse["check_results"].count() == 141


def test_invalid_data_stops_load_before_next_layer(warehouse, frame):
    versions_before = get_table_versions(warehouse)
    with pytest.raises(
        StageFailedError, match="silver_sales.amount_paid.positive"
    ) as exc_info:
        loads.daily_load(
            make_source_tables(frame, vehicle_sales=[sale(3, -5, at=MARCH)]),
            warehouse,
            RunContext("second", TODAY),
        )
    assert list(exc_info.value.outcome.stages) == [
        "ingest",
        "lookups",
        "snapshot",
        "silver",
    ]
    assert all(
        get_table_versions(warehouse)[name] == versions_before[name]
        for name in ("dim_vehicle", "fact_sales", "mart_product_mix")
    )
    log_df = warehouse["run_log"].where("run_id = 'second'")
    assert sorted_rows(log_df, "event", "errors", "failures") == [
        ("end", 0, 1),
        ("start", None, None),
    ]


def test_unknown_warning_fails_quality_gate(spark, warehouse, frame):
    strict_warehouse = Warehouse(
        spark, warehouse.location, Settings(known_warnings=("audit_customer_spend",))
    )
    with pytest.raises(StageFailedError) as exc_info:
        loads.daily_load(
            make_source_tables(frame, customer_totals=[]),
            strict_warehouse,
            RunContext("second", TODAY, full_refresh=True),
        )
    assert (exc_info.value.stage, exc_info.value.culprits) == (
        "gate",
        ["audit_customer_counts"],
    )


def test_incremental_load_updates_only_recent_rows_until_full_refresh(warehouse, frame):
    def load_fact_sales(run):
        for name in ("silver_vehicles", "silver_sales"):
            warehouse.load(name, run, source)
        for name in ("dim_vehicle", "fact_sales"):
            warehouse.load(name, run)
        return sorted_rows(
            warehouse["fact_sales"], "sale_id", "discount_amount", "_run_id"
        )

    lookback_start = LAST_SALE - timedelta(minutes=5)
    before_lookback = lookback_start - timedelta(seconds=1)
    source = make_source_tables(
        frame,
        vehicles=[version(1, "Comet", "hatch", Decimal(120), at=MARCH)],
        vehicle_sales=[
            sale(1, 90, at=FIRST_SALE),
            sale(3, 90, at=lookback_start),
            sale(4, 90, at=before_lookback),
        ],
    )
    assert load_fact_sales(RunContext("second")) == [
        (1, 10, "first"),
        (2, 0, "second"),
        (3, 30, "second"),
    ]
    assert load_fact_sales(RunContext("third", full_refresh=True)) == [
        (1, 30, "third"),
        (3, 30, "third"),
        (4, 30, "third"),
    ]


def test_batch_row_within_lookback_overwrites_newer_stored_row(warehouse, frame):
    older_sale = sale(2, 800, at=LAST_SALE - timedelta(minutes=2))
    warehouse.load(
        "silver_sales",
        RunContext(),
        make_source_tables(frame, vehicle_sales=[older_sale]),
    )
    assert sorted_rows(warehouse["silver_sales"], "sale_id", "amount_paid") == [
        (1, 90),
        (2, 800),
    ]


def test_build_evaluates_each_audit_once(warehouse, monkeypatch):
    results = loads.check(warehouse, RunContext(today=TODAY), LAYERS["audit"])
    monkeypatch.setattr(Audit, "build", None)
    assert (
        sorted_rows(
            build_inventory(warehouse, results).where("layer = 'audit'"), "row_count"
        )
        == [(0,)] * 8
    )


def test_marts_overwrite_only_changed_partitions_and_recover_after_failure(
    warehouse, frame, monkeypatch
):
    def refresh_marts(run_id):
        """Refresh the marts, assert they match a full rebuild, and return the months written for each."""
        publish(
            {},
            Warehouse.reopened(warehouse, Settings(incremental_marts=True)),
            RunContext(run_id),
            model_names(MARTS),
        )
        for mart in MARTS:
            assert sorted_rows(drop_run_metadata(warehouse[mart.name])) == sorted_rows(
                mart.build(warehouse)
            )
        written_dfs = (
            warehouse[mart.name].where(f"_run_id = '{run_id}'") for mart in MARTS
        )
        return [
            {month and int(month[-2:]) for (month,) in sorted_rows(df, "month")}
            for df in written_dfs
        ]

    def load_changes(**changes):
        publish(
            make_source_tables(frame, **changes),
            warehouse,
            RunContext(),
            with_downstream_tables(changes) - {*model_names(MARTS)},
        )

    # Set the date of January's only sale to null. Only the summary mart also rewrites February, whose growth depends on January.
    load_changes(vehicle_sales=[sale(1, 90, None, at=MARCH)])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "publish", None)
        refresh_marts("doomed")
    load_changes(vehicle_sales=[sale(3, 45, APRIL, at=APRIL)])
    assert refresh_marts("second") == [*[{4, None}] * 5, {2, 4, None}]

    # Rename Bruno, who has a sale in February.
    load_changes(sellers=[version(2, "Bruna", 2, at=JULY)])
    assert refresh_marts("third") == [{2}, set(), set(), {2}, set(), {2}]


def test_new_column_is_rejected_until_table_and_downstream_are_rebuilt(
    spark, warehouse, frame
):
    versions_before = get_table_versions(warehouse)
    warehouse = Warehouse.reopened(
        warehouse, Settings(extra_sales_columns=("arrived_at",))
    )
    late_arriving_seller = version(3, "Caio", 1, at=START - timedelta(days=1))
    source = make_source_tables(
        frame,
        vehicle_sales=[sale(1, 90), sale(3, 80, customer=9)],
        sellers=[late_arriving_seller],
    )
    with pytest.raises(SchemaMismatchError, match="silver_sales differ in arrived_at"):
        loads.with_retries(
            lambda run: loads.build(source, warehouse, run), RunContext("second", TODAY)
        )
    assert all(
        get_table_versions(warehouse)[name] == versions_before[name]
        for name in ("silver_sales", *LAYERS["gold"])
    )

    loads.rebuild(source, warehouse, RunContext("second", TODAY), ["silver_sales"])
    assert sorted_rows(
        spark.table(warehouse.view_name("fact_sales")), "sale_id", "arrived_at"
    ) == [(1, START), (3, START)]
    assert sorted_rows(
        spark.table(warehouse.view_name("audit_orphan_customer")), "sale_id"
    ) == [(3,)]
    assert sorted_rows(warehouse["mart_monthly_summary"], "revenue") == [(170,)]
    assert sorted_rows(warehouse["dim_seller"], "seller") == [("Ana",), ("Bruno",)]
    assert sorted_rows(
        warehouse["run_log"].where("run_id = 'second' AND event = 'end'"), "errors"
    ) == [(0,), (1,)]


def test_refresh_writes_only_selected_and_downstream_tables(warehouse, frame):
    versions_before = get_table_versions(warehouse)
    loads.refresh(
        make_source_tables(frame, customers=[version(3, "Eva", None, 1, at=MARCH)]),
        warehouse,
        RunContext(),
        ["customers"],
    )
    written_tables = {
        name
        for name, number in get_table_versions(warehouse).items()
        if number != versions_before[name]
    }
    assert written_tables == {"customers", "silver_customers", "dim_customer"}
    assert sorted_rows(warehouse["dim_customer"], "customer") == [
        ("Carla",),
        ("Davi",),
        ("Eva",),
    ]


def test_stale_summary_fails_revenue_check(warehouse, frame):
    warehouse.load(
        "silver_sales",
        RunContext(),
        make_source_tables(frame, vehicle_sales=[sale(3, 90, at=MARCH)]),
    )
    warehouse.load("fact_sales", RunContext())
    results = loads.check(
        warehouse, RunContext(today=TODAY), ["fact_sales", "mart_monthly_summary"]
    )
    assert [result.check_name for result in results if result.failed] == [
        "revenue_gaps"
    ]


def test_failed_checks_are_not_retried():
    attempts = []

    def failing_job(run):
        attempts.append(run)
        raise QualityError("bad data")

    with pytest.raises(QualityError):
        loads.with_retries(failing_job, RunContext(), pause=timedelta(0))
    assert len(attempts) == 1


@pytest.mark.parametrize("fatal_write", [2, 3], ids=["after a load", "during a load"])
def test_backfill_resumes_from_first_incomplete_quarter(
    spark, frame, tmp_path, monkeypatch, fatal_write
):
    sales = [
        sale(1, 10, at=MARCH),
        sale(2, 20, at=APRIL),
        sale(2, 20, at=APRIL),
        sale(1, None, at=JULY),
    ]
    source = make_source_tables(frame, vehicle_sales=sales)
    original_publish = Table.publish

    def publish_with_injected_failure(table, new_version):
        if new_version.number == fatal_write:
            raise InterruptedError
        original_publish(table, new_version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", publish_with_injected_failure)
        backfill_sales(source, Warehouse(spark, str(tmp_path)), RunContext())
    reopened_warehouse = Warehouse(spark, str(tmp_path))
    journal_df = (
        backfill_sales(source, reopened_warehouse, RunContext())
        .orderBy("quarter_start")
        .drop("quarter_start", "load_limit")
    )
    assert [tuple(row) for row in journal_df.collect()] == [
        (1, 1, 0, 1, 10),
        (3, 1, 1, 2, 30),
        (3, 0, 2, 2, 20),
    ]
    # Each quarter is written once, in two commits: its rows, then the rest of its journal entry.
    assert reopened_warehouse.table("silver_sales").version().number == 6


def test_backfill_rerun_loads_new_rows_in_open_quarter(spark, frame, tmp_path):
    sales = [
        sale(1, 10, at=MARCH),
        sale(2, 20, at=APRIL),
        sale(3, 30, at=APRIL + timedelta(days=40)),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for sale_count in (2, 3, 3):
        journal_df = backfill_sales(
            make_source_tables(frame, vehicle_sales=sales[:sale_count]),
            warehouse,
            RunContext(),
        )
    assert sorted_rows(
        journal_df.selectExpr("month(quarter_start)", "stored_revenue")
    ) == [(1, 10), (4, 30), (4, 60)]
