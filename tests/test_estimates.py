"""Tests for approximate aggregates against exact results, and for predictions against held-out sales."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal
from statistics import mean

import pytest

from forecourt.analytics import forecast
from forecourt.analytics.discount_model import DiscountModel
from forecourt.analytics.revenue import approx_region_reach
from forecourt.queries import analyses
from tests.comparison import sorted_rows, run_sql

MONTHLY_REVENUE_SCHEMA = (
    "region string, month string, sales_count bigint, revenue decimal(20,2)"
)
DISCOUNTS_SCHEMA = "sold_at timestamp_ntz, segment string, seller_id bigint, vehicle_id bigint, discount_rate double"


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_reach_is_close_to_exact_counts(spark, folder):
    _, exact_rows = run_sql(
        """SELECT region, period, count(*) AS n, count(DISTINCT customer_id) AS c, count(DISTINCT seller_id) AS s
        FROM (SELECT *, unnest([month, year(sold_at)::TEXT, 'all']) AS period FROM fact_sales WHERE month IS NOT NULL)
        GROUP BY ALL""",
        folder,
    )
    estimates = sorted_rows(analyses.approx_region_reach(spark, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_approx_reach_is_zero_when_all_ids_are_null(frame):
    sales = frame(
        "month string, dealership_id bigint, customer_id bigint, seller_id bigint",
        ("2024-01", 1, None, 0),
    )
    reach = approx_region_reach(sales, frame("dealership_id bigint, region string"))
    assert sorted_rows(reach) == [
        (None, period, 1, 0, 1) for period in ("2024", "2024-01", "all")
    ]


def test_approx_quantiles_are_observed_rates_within_rank_tolerance(spark, folder):
    query = """SELECT month, segment, list(discount_rate ORDER BY discount_rate) AS rates
        FROM fact_sales WHERE discount_rate IS NOT NULL GROUP BY ALL"""
    rates_by_group = {
        (month, segment): rates for month, segment, rates in run_sql(query, folder)[1]
    }
    estimates = sorted_rows(analyses.approx_discount_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(rates) for group, rates in rates_by_group.items()
    }
    for month, segment, count, *percentiles in estimates:
        rates = rates_by_group[month, segment]
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(rates, estimate) + 1, bisect_right(rates, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_discount_model_beats_mean_baseline_on_holdout_sales(spark, folder):
    query = """SELECT sale_id, discount_rate, sold_at >= '2025-01-01' AS is_scored FROM fact_sales
        WHERE month IS NOT NULL AND list_price > 0 AND abs(discount_rate) < 1"""
    _, sales = run_sql(query, folder)
    baseline = mean(rate for _, rate, is_scored in sales if not is_scored)
    scored = sorted_rows(analyses.expected_discount_model(spark, folder))
    assert [row[:2] for row in scored] == [row[:2] for row in sales if row[2]]
    mean_abs_error = mean(abs(rate - predicted) for _, rate, predicted in scored)
    assert mean_abs_error < 0.75 * mean(abs(rate - baseline) for _, rate, _ in scored)


def test_discount_model_handles_unseen_inputs_and_ignores_actual_rate(frame):
    january = datetime(2024, 1, 1)
    model = DiscountModel.fit(
        frame(
            DISCOUNTS_SCHEMA,
            *[(january, "A", 1, 1, 0.3), (january, "A", 2, 1, 0.1)] * 20,
        )
    )
    holdout = frame(
        DISCOUNTS_SCHEMA,
        (january, "A", 1, 1, 0.9),
        (january, "A", 1, 1, -0.9),
        (None, None, None, 9, 0.0),
    )
    unseen, seen_a, seen_b = (
        rate
        for _, rate in sorted_rows(model.predict(holdout), "seller_id", "expected_rate")
    )
    assert unseen == pytest.approx(0.2)
    assert seen_a == seen_b == pytest.approx(0.3, abs=0.01)


def test_forecast_beats_mean_baseline_on_holdout_months(spark, folder):
    query = """SELECT region, avg(revenue) AS usual FROM mart_sales_by_region
        WHERE month < '2025-06' AND region IS NOT NULL GROUP BY ALL"""
    baselines = dict(run_sql(query, folder)[1])
    rows = sorted_rows(analyses.region_revenue_forecast(spark, folder))
    assert [row[:2] for row in rows] == [
        (region, f"2025-{month:02}") for region in baselines for month in range(6, 12)
    ]
    total_abs_error = sum(
        abs(float(actual) - predicted) for _, _, actual, predicted in rows
    )
    assert total_abs_error < 0.75 * sum(
        abs(float(actual) - baselines[region]) for region, _, actual, _ in rows
    )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(frame):
    history = {
        "2023-01": 100,
        "2023-02": 300,
        "2024-01": 200,
        "2024-02": 600,
        "2025-01": 999_999,
    }
    rows = [
        ("North", month, 10, Decimal(revenue)) for month, revenue in history.items()
    ]
    rows += [
        ("Idle", "2024-01", 1, None),
        ("New", "2025-01", 1, Decimal(5)),
        (None, "2024-01", 1, Decimal(5)),
    ]
    assert sorted_rows(
        forecast.forecast_region_revenue(
            frame(MONTHLY_REVENUE_SCHEMA, *rows), date(2025, 1, 1), 2
        )
    ) == [
        ("Idle", "2025-01", 0, 0.0),
        ("Idle", "2025-02", 0, 0.0),
        ("North", "2025-01", 999_999, pytest.approx(400)),
        ("North", "2025-02", 0, pytest.approx(1200)),
    ]
