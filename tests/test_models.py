"""Tests for error-prone business rules in the models, using hand-calculated expected results."""

from datetime import datetime
from decimal import Decimal

from forecourt.analytics import discounts
from forecourt.models.catalog import MODELS, DerivedTables
from forecourt.plans.publishing import (
    DEPENDENCY_LEVELS,
    with_downstream_tables,
    with_upstream_tables,
)
from forecourt.settings import Settings
from tests.comparison import money, sorted_rows
from tests.samples import make_source_tables, sale, version


def test_prices_are_rounded_to_cents_before_band_join(frame):
    prices = ["0", "500.004", "500.005", "-1", None]
    vehicles = [
        version(key, "Comet", " hatch " if key else "van", money(price))
        for key, price in enumerate(prices)
    ]
    dim_vehicle_df = DerivedTables(make_source_tables(frame, vehicles=vehicles))[
        "dim_vehicle"
    ]
    assert sorted_rows(
        dim_vehicle_df, "vehicle_id", "standard_type", "category", "segment"
    ) == [
        (0, "VAN", "Other", "Standard"),
        (1, "Hatchback", "Passenger", "Standard"),
        (2, "Hatchback", "Passenger", "Premium"),
        (3, "Hatchback", "Passenger", None),
        (4, "Hatchback", "Passenger", None),
    ]


def test_seller_keeps_home_state_for_out_of_state_sale(frame):
    tables = DerivedTables(
        make_source_tables(frame, vehicle_sales=[sale(1, 90, seller=1, dealership=2)])
    )
    assert sorted_rows(tables["mart_sales_by_seller"], "state") == [("Alto",)]
    assert sorted_rows(tables["mart_sales_by_dealership"], "state") == [("Baixo",)]


def test_top_labels_aggregate_by_name_and_skip_null_month(frame):
    vehicles = [
        version(key, name, "van", Decimal(100))
        for key, name in ((1, "X"), (2, " X"), (3, "A"))
    ]
    sales = [
        sale(key, 90, vehicle=vehicle)
        for key, vehicle in enumerate((1, 1, 2, 2, 3, 3, 3))
    ] + [sale(9, 90, None)]
    summary_df = DerivedTables(
        make_source_tables(frame, vehicles=vehicles, vehicle_sales=sales)
    )["mart_monthly_summary"]
    assert sorted_rows(summary_df, "month", "top_vehicle", "top_seller") == [
        (None, None, None),
        ("2025-01", "X", "Ana"),
    ]


def test_discount_rate_is_weighted_and_nulls_rank_first(frame):
    vehicles = [
        version(1, "Comet", "van", Decimal(100)),
        version(2, "Titan", "van", Decimal(400)),
    ]
    sales = [
        sale(1, 50),
        sale(2, 400, vehicle=2),
        sale(3, 90, seller=2),
        sale(4, 1, vehicle=9),
        sale(5, 99, seller=9),
    ]
    mart_df = DerivedTables(
        make_source_tables(frame, vehicles=vehicles, vehicle_sales=sales)
    )["mart_discount_by_seller"]
    assert sorted_rows(mart_df, "discount_rank", "seller_id", "discount_rate") == [
        (1, 1, None),
        (2, 1, 0.1),
        (2, 2, 0.1),
        (4, 9, 0.01),
    ]


def test_outlier_detection_requires_variance_across_sellers(frame):
    def make_sales(year, get_amount):
        keys = (
            (year * 1000 + seller * 10 + i, seller)
            for seller in range(12)
            for i in range(5)
        )
        return [
            sale(sale_id, get_amount(seller), datetime(year, 1, 1), seller=seller)
            for sale_id, seller in keys
        ]

    sales = make_sales(2023, lambda seller: 90) + make_sales(
        2024, lambda seller: 50 if seller == 7 else 90
    )
    fact_df = DerivedTables(make_source_tables(frame, vehicle_sales=sales))[
        "fact_sales"
    ]
    assert sorted_rows(
        discounts.find_outlier_sellers(fact_df), "year", "seller_id"
    ) == [(2024, 7)]


def test_audit_tolerance_is_configurable(frame):
    source = make_source_tables(frame, vehicle_sales=[sale(1, 91), sale(2, 900)])
    assert DerivedTables(source)["audit_sales_totals"].count() == 1
    assert (
        DerivedTables(source, Settings.from_toml("tolerance = 1.0"))[
            "audit_sales_totals"
        ].count()
        == 0
    )


def test_every_table_is_published_after_its_inputs():
    published = set()
    for level in DEPENDENCY_LEVELS:
        assert all(
            published.issuperset(MODELS[name].inputs)
            for name in level
            if name in MODELS
        )
        published.update(level)


def test_table_selection_follows_lineage():
    assert with_upstream_tables(["dim_state"]) == {
        "dim_state",
        "silver_states",
        "states",
        "state_regions",
    }
    assert with_downstream_tables(["customers"]) == {
        "customers",
        "silver_customers",
        "dim_customer",
        "audit_orphan_customer",
        "audit_customer_counts",
    }
