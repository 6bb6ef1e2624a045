"""Tests for quarantining sales with failure reasons and releasing them once they or their parent rows are corrected."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from forecourt.analytics.ageing import quarantine_ageing
from forecourt.models.catalog import DerivedTables
from forecourt.plans.quarantine import load_with_quarantine
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import (
    ACCEPTED_SALES,
    HELD_SALES,
    LAYERS,
    RELEASED_SALES,
    Warehouse,
)
from tests.comparison import sorted_rows
from tests.samples import TODAY, make_source_tables, sale, version

MARCH = datetime(2025, 3, 1)


def test_quarantine_and_release_recover_from_crash_and_are_idempotent(
    spark, frame, tmp_path, monkeypatch
):
    sales = [
        sale(1, 90),
        sale(2, 90, customer=3),
        sale(3, -5, seller=None),
        sale(4, 0, None),
        sale(5, 900, vehicle=2),
    ]
    initial_tables = DerivedTables(make_source_tables(frame, vehicle_sales=sales))
    updated_tables = DerivedTables(
        make_source_tables(
            frame,
            vehicle_sales=[
                *sales,
                sale(3, 95, seller=None, at=MARCH),
                sale(4, 80, MARCH, at=MARCH),
            ],
            customers=[version(key, "Carla", None, 1) for key in (1, 3)],
            vehicles=[version(key, "Comet", "van", Decimal(100)) for key in (1, 2)],
        )
    )
    warehouse = Warehouse(spark, str(tmp_path))
    load_with_quarantine(initial_tables, warehouse, RunContext("first", TODAY))
    assert sorted_rows(warehouse[ACCEPTED_SALES], "sale_id") == [(1,), (5,)]

    monkeypatch.setattr(warehouse.table(HELD_SALES), "publish", None)
    with pytest.raises(TypeError):
        load_with_quarantine(updated_tables, warehouse, RunContext("second", TODAY))
    warehouse = Warehouse.reopened(warehouse)
    load_with_quarantine(updated_tables, warehouse, RunContext("second", TODAY))
    assert sorted_rows(warehouse[ACCEPTED_SALES], "sale_id") == [(1,), (2,), (4,)]
    assert sorted_rows(
        warehouse[HELD_SALES], "sale_id", "held_by", "first_reasons", "reasons"
    ) == [
        (
            3,
            "first",
            "amount_paid.positive,discount_rate.range,seller_id.not_null",
            "seller_id.not_null",
        ),
        (5, "second", "discount_rate.range", "discount_rate.range"),
    ]
    assert sorted_rows(
        warehouse[RELEASED_SALES], "sale_id", "first_reasons", "_run_id"
    ) == [
        (2, "customer_id.relationships", "second"),
        (4, "amount_paid.positive,sold_at.not_null", "second"),
    ]

    rows_before = [sorted_rows(warehouse[name]) for name in LAYERS["quarantine"]]
    load_with_quarantine(updated_tables, warehouse, RunContext("third", TODAY))
    assert [
        sorted_rows(warehouse[name]) for name in LAYERS["quarantine"]
    ] == rows_before


def test_ageing_is_measured_from_load_that_started_quarantine(spark, frame, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    sales = []
    batches_by_day = {
        1: [(1, 90, None), (2, 0, None), (3, 70, 1)],
        8: [(1, 95, 1), (2, 80, None)],
        31: [(1, 95, None), (3, None, None)],
    }
    for day, batch in batches_by_day.items():
        sales += [
            sale(key, amount, seller=seller, at=MARCH.replace(day=day))
            for key, amount, seller in batch
        ]
        run = RunContext(today=TODAY, started_at=MARCH.replace(day=day, tzinfo=UTC))
        load_with_quarantine(
            DerivedTables(make_source_tables(frame, vehicle_sales=sales)),
            warehouse,
            run,
        )
    quarantined_df = warehouse[HELD_SALES]
    released_df = warehouse[RELEASED_SALES]
    assert sorted_rows(
        quarantine_ageing(quarantined_df, released_df, date(2025, 3, 31))
    ) == [
        ("amount_paid.not_null", "held", 0, 1, None, 0, 0),
        ("seller_id.not_null", "held", 0, 2, 95, 0, 0),
        ("seller_id.not_null", "held", 30, 1, 80, 30, 30),
        ("seller_id.not_null", "released", 7, 1, 95, 7, 7),
    ]
    assert (
        sorted_rows(
            quarantine_ageing(quarantined_df.limit(0), released_df.limit(0), TODAY)
        )
        == []
    )


def test_validated_sales_are_staged_as_zstd_parquet(
    spark, frame, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    files = []
    monkeypatch.setattr(
        warehouse.table(ACCEPTED_SALES),
        "replace",
        lambda df: files.extend(df.inputFiles()),
    )
    load_with_quarantine(
        DerivedTables(make_source_tables(frame, vehicle_sales=[sale(1, 90)])),
        warehouse,
        RunContext("first", TODAY),
    )
    assert files and all(file.endswith(".zstd.parquet") for file in files)
