"""Streaming results match batch results despite out-of-order rows, restarts and micro-batch replay."""

import random
import re
from datetime import datetime
from pathlib import Path

import pytest

from forecourt.models.catalog import DerivedTables
from forecourt.models.marts import sales_volume
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.schemas import CUSTOMERS, SALES
from forecourt.storage.table import Table
from forecourt.streaming.jobs import LiveTable
from forecourt.streaming.monitoring import arrival_counts
from forecourt.streaming.sales import merge_sales
from tests.comparison import assert_same_rows, sorted_rows
from tests.samples import START, make_source_tables, sale, version

MARCH = datetime(2025, 3, 1)
APRIL = datetime(2025, 4, 1)


def random_versions(seed):
    rng = random.Random(seed)
    return [
        sale(
            rng.choice([None, *range(100, 115)]),
            rng.choice([None, "0", "5.001", "5.004", "-5"]),
            rng.choice([None, START, MARCH]),
            vehicle=rng.choice([None, 1]),
            dealership=rng.choice([None, 1]),
            customer=rng.choice([None, 1, 2, 9]),
            at=rng.choice([None, START, MARCH]),
        )
        for _ in range(40)
    ]


# Sale 1 changes month and dealership, 2 receives an out-of-order version, 3 and 4 have versions with equal
# timestamps and sub-cent amount differences, 5 has a late-arriving customer, and 6 moves to a missing customer.
INPUT_BATCHES = [
    {
        SALES: [
            sale(1, 90, APRIL, dealership=2),
            sale(2, 80, at=MARCH),
            sale(3, "70.004", START),
            sale(4, "70.001", MARCH),
            sale(5, 60, customer=2),
            sale(6, 50),
            *random_versions(5),
        ],
        CUSTOMERS: [version(1, "Carla", None, 1), version(None, "Nobody", None, 1)],
    },
    {
        SALES: [
            sale(1, None, at=MARCH),
            sale(2, 10, customer=9),
            sale(3, "70.001", MARCH),
            sale(4, "70.004", START),
            sale(6, 50, customer=9, at=MARCH),
            *random_versions(6),
        ],
        CUSTOMERS: [version(1, "Carla", None, 1), version(2, "Davi", None, 2)],
    },
]

BATCH_RESULTS = {
    "live_silver_sales": lambda tables: tables["silver_sales"],
    "live_fact_sales": lambda tables: tables["fact_sales"],
    "live_dealership_revenue": lambda tables: (
        tables["silver_sales"].groupBy("month", "dealership_id").agg(*sales_volume())
    ),
    "live_arrival_checks": lambda tables: arrival_counts(tables["vehicle_sales"]),
    "live_orphan_sales": lambda tables: tables["audit_orphan_customer"],
}


@pytest.mark.parametrize(
    ("name", "result_is_written"),
    [
        ("live_silver_sales", True),
        ("live_fact_sales", True),
        ("live_arrival_checks", True),
        ("live_dealership_revenue", True),
        ("live_dealership_revenue", False),
        ("live_orphan_sales", False),
    ],
)
def test_live_table_recovers_from_mid_batch_failure(
    spark, frame, tmp_path, monkeypatch, name, result_is_written
):
    all_rows = {
        entity.source: [row for batch in INPUT_BATCHES for row in batch[entity]]
        for entity in (SALES, CUSTOMERS)
    }
    tables = DerivedTables(make_source_tables(frame, **all_rows))
    live_table = LiveTable(Warehouse(spark, str(tmp_path / "warehouse")), name)
    original_publish = Table.publish

    def write_input_batch(batch_index):
        for entity, rows in INPUT_BATCHES[batch_index].items():
            frame(entity.schema, *rows).coalesce(1).write.parquet(
                str(tmp_path / entity.source / str(batch_index))
            )

    def run_stream():
        live_table.start(
            str(tmp_path), RunContext(), dimensions=tables
        ).awaitTermination()

    def fail_on_result_publish(table, new_version):
        is_result = Path(table.location).name == "result"
        if result_is_written or not is_result:
            original_publish(table, new_version)
        if is_result:
            raise RuntimeError("power cut")

    write_input_batch(0)
    run_stream()
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Table, "publish", fail_on_result_publish)
        run_stream()
    run_stream()

    expected_df = BATCH_RESULTS[name](tables)
    assert live_table.read().dtypes == expected_df.dtypes
    assert_same_rows(sorted_rows(live_table.read()), sorted_rows(expected_df))


def test_merge_scans_table_once_and_rewrites_only_affected_partitions(
    spark, frame, tmp_path, executed_plans
):
    table = Table(spark, str(tmp_path / "sales"), "month")
    merge_sales(
        frame(SALES.schema, sale(1, 10, START), sale(2, 20, MARCH), sale(3, 30, None)),
        table,
    )
    executed_plans.clear()
    batch_df = frame(SALES.schema, sale(1, 10, START), sale(2, 25, APRIL, at=APRIL))
    merge_sales(batch_df, table)

    folders_scanned = re.findall(
        r"FileIndex\((\d+) paths\)\[\S*/sales/_data", "".join(executed_plans)
    )
    assert folders_scanned == ["3", "1"]
    assert table.rewritten_since(1) == {"2025-03", "2025-04"}
    merge_sales(batch_df, table)
    assert table.version().number == 2


def test_large_merge_does_not_shuffle_existing_sales_by_key(
    spark, frame, tmp_path, configure, executed_plans
):
    table = Table(spark, str(tmp_path / "sales"), "month")
    merge_sales(
        frame(SALES.schema, *(sale(key, 10, START) for key in range(1, 100))), table
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    rng = random.Random(0)
    keys = [1, *(rng.getrandbits(62) for _ in range(20_000))]
    merge_sales(
        frame(SALES.schema, *(sale(key, 20, START, at=APRIL) for key in keys)), table
    )

    (plan,) = (plan for plan in executed_plans if "LeftAnti" in plan)
    assert re.search("BroadcastHashJoin.*LeftAnti", plan)
    assert sorted_rows(table.read().groupBy("amount_paid").count()) == [
        (10, 98),
        (20, 20_001),
    ]


def test_row_is_late_after_load_interval_plus_lookback(frame):
    arrived_at = datetime(2025, 1, 2, 7)
    change_times = [datetime(2025, 1, 1, 6, 55), datetime(2025, 1, 1, 6, 54, 59), None]
    rows = [
        (*sale(1, "0.001", at=changed_at)[:-1], arrived_at)
        for changed_at in change_times
    ]
    assert sorted_rows(arrival_counts(frame(SALES.schema, *rows))) == [
        (arrived_at.date(), 3, 0, 0, 0, 0, 2)
    ]
