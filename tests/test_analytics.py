"""Tests for analytics business rules against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from forecourt.analytics import (
    discounts,
    discrepancies,
    drift,
    pricing,
    revenue,
    timeliness,
)
from forecourt.models import marts
from forecourt.models.catalog import MARTS, DerivedTables
from forecourt.quality.gate import find_regressions
from tests.comparison import money, sorted_rows
from tests.samples import START, TODAY, make_source_tables, sale, version

JANUARY, FEBRUARY, APRIL = (datetime(2025, month, 1) for month in (1, 2, 4))


@pytest.fixture
def derived(frame):
    return lambda *sales, **overrides: DerivedTables(
        make_source_tables(frame, vehicle_sales=sales, **overrides)
    )


def with_arrival_time(row, arrived_at):
    return (*row[:-1], arrived_at)


def test_region_mart_counts_distinct_ids_and_groups_unknown_dealerships_under_null(
    derived,
):
    tables = derived(
        sale(1, 90, JANUARY),
        sale(2, 60, JANUARY, dealership=3),
        sale(3, None, JANUARY, seller=None, customer=2),
        sale(4, 150, JANUARY, dealership=2, customer=None),
        sale(5, 100, JANUARY, dealership=None, seller=None),
        sale(6, 100, JANUARY, dealership=9, seller=9),
        sale(7, 75, APRIL),
        dealerships=[
            version(1, "Harbour", 1),
            version(2, "Valley", 2),
            version(3, "Quay", 1),
        ],
    )
    assert sorted_rows(tables["mart_sales_by_region"]) == [
        ("2025-01", None, 2, 200, 100.0, 0.0, 1, 1, 1, 0.4, 1, None),
        ("2025-01", "North", 3, 150, 50.0, 25.0, 2, 1, 2, 0.3, 2, None),
        ("2025-01", "South", 1, 150, 150.0, -50.0, 1, 1, 0, 0.3, 2, None),
        ("2025-04", "North", 1, 75, 75.0, 25.0, 1, 1, 1, 1.0, 1, -0.5),
    ]


def test_weakest_regions_include_ties_and_exclude_nulls(derived):
    sales = [
        (JANUARY, 1, 30),
        (JANUARY, 2, 90),
        (JANUARY, 9, 1),
        (APRIL, 1, 10),
        (APRIL, 2, 30),
        (None, 1, 1),
    ]
    tables = derived(
        *(
            sale(i, amount, day, dealership=dealer_id)
            for i, (day, dealer_id, amount) in enumerate(sales)
        )
    )
    weakest = revenue.weakest_regions(
        marts.region_revenue(tables["silver_sales"], tables["dim_dealership"])
    )
    assert sorted_rows(weakest, "month", "measure", "region") == [
        ("2025-01", "revenue", "North"),
        ("2025-04", "growth", "North"),
        ("2025-04", "growth", "South"),
        ("2025-04", "revenue", "North"),
    ]


def test_new_and_dropped_segments_contribute_to_revenue_change(derived):
    tables = derived(
        sale(1, 100),
        sale(2, 300, vehicle=2),
        sale(3, 200, APRIL),
        sale(4, 40, APRIL, vehicle=9),
    )
    assert sorted_rows(revenue.segment_contributions(tables["fact_sales"])) == [
        ("2025-04", None, 40, 0, 40, 0.1),
        ("2025-04", "Premium", 0, 300, -300, -0.75),
        ("2025-04", "Standard", 200, 100, 100, 0.25),
    ]


def test_month_to_date_total_resets_each_month(derived):
    january_2 = JANUARY + timedelta(days=1)
    sales = [(JANUARY, 10), (JANUARY, 5), (january_2, None), (FEBRUARY, 7), (None, 99)]
    tables = derived(
        *(sale(i, amount, day) for i, (day, amount) in enumerate(sales)),
        sale(9, None, seller=None),
    )
    assert sorted_rows(
        revenue.seller_daily_sales(tables["silver_sales"], tables["silver_sellers"])
    ) == [
        (None, date(2025, 1, 1), None, 1, None, None),
        (1, date(2025, 1, 1), "Ana", 2, 15, 15),
        (1, date(2025, 1, 2), "Ana", 1, None, 15),
        (1, date(2025, 2, 1), "Ana", 1, 7, 7),
    ]


def test_dealership_discount_rates_include_network_rate(derived):
    tables = derived(
        sale(1, 50),
        sale(2, None),
        sale(3, 110, dealership=None),
        sale(4, 100, dealership=None),
    )
    rates = discounts.discount_rates_by_dealership(
        tables["fact_sales"], tables["silver_dealerships"]
    )
    assert sorted_rows(
        rates, "dealership", "list_total", "discount_rate", "network_rate"
    ) == [
        (None, 200, -0.05, 0.1),
        ("Harbour Cars", 200, 0.25, 0.1),
    ]


def test_price_band_revision_reclassifies_sold_and_unsold_vehicles(derived):
    bands = [
        ("Standard", 0, 500, 1, JANUARY),
        ("Standard", 0, 50, 1, APRIL),
        ("Premium", 50, 1000, 2, APRIL),
    ]
    tables = derived(
        *(
            sale(sale_id, amount, vehicle=vehicle)
            for sale_id, amount, vehicle in ((1, 90, 1), (2, None, 1), (3, 5, 9))
        ),
        vehicles=[
            version(i, "Comet", "van", money(price))
            for i, price in enumerate((50, 100, 900, None))
        ],
        price_bands=[
            (name, Decimal(low), Decimal(high), order, None, ts)
            for name, low, high, order, ts in bands
        ],
    )
    impact = pricing.band_revision_impact(
        tables["silver_vehicles"], tables["silver_sales"], tables["price_bands"]
    )
    assert sorted_rows(impact) == [
        (APRIL, None, None, 1, 0, None),
        (APRIL, None, "Premium", 1, 0, None),
        (APRIL, "Standard", "Premium", 1, 2, 90),
        (APRIL, "Standard", "Standard", 1, 0, None),
    ]


def test_only_late_rows_before_cutoff_are_missed(derived):
    cutoff = FEBRUARY - timedelta(minutes=5)
    before_cutoff = cutoff - timedelta(seconds=1)
    late = [
        sale(2, 1, at=before_cutoff),
        sale(3, 1, at=before_cutoff),
        sale(4, 1, at=cutoff),
        sale(5, 2),
        sale(None, 1),
    ]
    tables = derived(
        sale(1, 1, at=FEBRUARY),
        sale(2, 1),
        sale(5, 1),
        *(with_arrival_time(row, APRIL) for row in late),
    )
    assert sorted_rows(drift.find_missed_rows(tables, APRIL)) == [
        ("vehicle_sales", 2, "stale", START, before_cutoff, cutoff),
        ("vehicle_sales", 3, "missing", None, before_cutoff, cutoff),
    ]


def test_reports_first_matching_discrepancy_per_sale(derived):
    purchases = [
        (2, 5),
        (2, 5),
        (3, "10.01"),
        (4, "10.02"),
        (5, None),
        (6, 0),
        (7, 1),
        (7, 1),
        (None, 1),
    ]
    tables = derived(
        *(sale(sale_id, 10) for sale_id in range(1, 6)),
        sale(6, None),
        purchase_list=[
            (sale_id, None, None, money(amount), None) for sale_id, amount in purchases
        ],
    )
    assert sorted_rows(
        discrepancies.sales_by_id(tables["silver_sales"], tables["purchase_list"])
    ) == [
        (1, "not_in_control", 10, 0, None),
        (2, "repeated", 10, 2, 10),
        (4, "amount", 10, 1, money("10.02")),
        (5, "amount", 10, 1, None),
        (7, "not_in_warehouse", None, 2, 2),
    ]


def test_restatements_use_null_safe_comparison_of_reported_columns(frame):
    schema = "sale_id int, amount_paid int, list_price int, segment string, region string, month string, seller_id int"
    nulls = (None,) * 5
    old = frame(
        schema, (1, *nulls, 1), (2, *nulls, 1), (3, 5, *nulls[1:], 1), (4, *nulls, 1)
    )
    new = frame(
        schema,
        (1, *nulls, 2),
        (2, None, 7, *nulls[2:], 1),
        (3, *nulls, 1),
        (5, *nulls, 1),
    )
    assert sorted_rows(
        drift.find_restated_sales(old, new),
        "sale_id",
        "change",
        "old_amount_paid",
        "new_list_price",
    ) == [
        (2, "restated", None, 7),
        (3, "restated", 5, None),
        (5, "added", None, None),
    ]


def test_freshness_includes_empty_tables_and_arrivals_with_null_ids(derived):
    future = datetime(2035, 1, 1)
    tables = derived(
        sale(1, 1),
        with_arrival_time(sale(None, 1, at=future), datetime(2025, 5, 30)),
        sellers=[],
    )
    freshness = {
        row[0]: row[1:]
        for row in sorted_rows(timeliness.source_freshness(tables, TODAY))
    }
    assert len(freshness) == 7
    assert freshness["sellers"] == (None, None, None, 0)
    assert freshness["vehicle_sales"] == (datetime(2025, 5, 30), 2, START, 0)


def test_lookback_coverage_distinguishes_missed_versions_from_redeliveries(derived):
    one_hour_late = sale(3, 1, at=FEBRUARY - timedelta(hours=1))
    late = [sale(1, 1), sale(1, 2), one_hour_late, one_hour_late, sale(None, 1)]
    tables = derived(
        sale(1, 1),
        sale(2, 1, at=FEBRUARY),
        *(with_arrival_time(row, APRIL) for row in late),
    )
    coverage = timeliness.lookback_coverage(tables, [59, 60, 259_200]).where(
        "table_name = 'vehicle_sales'"
    )
    assert sorted_rows(coverage.drop("table_name")) == [
        (59, 2, 2, 6),
        (60, 1, 1, 6),
        (259_200, 0, 0, 6),
    ]


def test_regressions_include_higher_failure_rates_and_non_comparable_failures(frame):
    schema = "check_name string, failures bigint, table_rows bigint, status string"
    passed = (0, 10, "pass")
    errored = (None, None, "error")
    baseline = [
        ("worse", 1, 10, "warn"),
        ("grown", 1, 10, "fail"),
        ("broken", *passed),
        ("mended", *errored),
    ]
    current = [
        ("worse", 3, 20, "warn"),
        ("grown", 2, 20, "fail"),
        ("broken", *errored),
        ("mended", *passed),
    ]
    assert sorted_rows(
        find_regressions(
            frame(schema, *baseline), frame(schema, *current, ("new", 5, 20, "fail"))
        )
    ) == [
        ("broken", 0, None, 0.0, None, "error"),
        ("new", None, 5, None, 0.25, "fail"),
        ("worse", 1, 3, 0.1, 0.15, "warn"),
    ]


def test_marts_and_analyses_are_empty_without_sales(derived):
    tables = derived(purchase_list=[])
    results = [
        *(tables[mart.name] for mart in MARTS),
        revenue.segment_contributions(tables["fact_sales"]),
        revenue.seller_daily_sales(tables["silver_sales"], tables["silver_sellers"]),
        discounts.discount_rates_by_dealership(
            tables["fact_sales"], tables["silver_dealerships"]
        ),
        discrepancies.sales_by_id(tables["silver_sales"], tables["purchase_list"]),
    ]
    assert all(df.isEmpty() for df in results)
