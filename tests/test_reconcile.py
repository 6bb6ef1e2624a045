"""Tests for reconciliation against control tables, including each policy for missing rows."""

from decimal import Decimal

import pytest

from forecourt.operators.reconcile import reconcile_by_key, reconcile_totals
from tests.comparison import assert_same_rows, money, explain_plan, sorted_rows

CENT = Decimal("0.01")


@pytest.fixture
def amounts(frame):
    def make_amounts_df(amount_col, *rows):
        return frame(
            f"key string, {amount_col} decimal(20,2)",
            *((key, money(amount)) for key, amount in rows),
        )

    return make_amounts_df


@pytest.mark.parametrize(
    ("missing", "further_findings"),
    [
        ("ignore", []),
        ("flag", [("unreported", None), (None, None)]),
        (
            "zero",
            [("unreported", 3), ("unknown", 5), ("unsold", 4), (None, 7), (None, 7)],
        ),
    ],
)
def test_reconcile_by_key_applies_missing_key_policy(
    amounts, missing, further_findings
):
    actual_df = amounts(
        "ours",
        ("close", "1.00"),
        ("off", "1.00"),
        ("unreported", 3),
        ("unsold", None),
        (None, 7),
    )
    control_df = amounts(
        "theirs",
        ("close", "1.01"),
        ("off", "1.02"),
        ("unknown", 5),
        ("unsold", 4),
        (None, 7),
    )
    mismatches_df = reconcile_by_key(
        actual_df, control_df, "key", CENT, missing=missing
    )
    assert_same_rows(
        sorted_rows(mismatches_df, "key", "difference"),
        [("off", 2 * CENT), *further_findings],
    )


def test_reconcile_totals_flags_count_and_sum_mismatches_but_not_null_sums(amounts):
    actual_df = amounts("amount", ("count", 2), ("sum", 1), ("null", None), (None, 1))
    control_df = amounts(
        "amount",
        ("count", 1),
        ("count", 1),
        ("sum", "1.02"),
        ("null", 9),
        (None, "1.01"),
        ("extra", 1),
    )
    mismatches_df = reconcile_totals(
        actual_df, {"theirs": control_df}, "amount", CENT, by=["key"]
    )
    assert sorted_rows(mismatches_df.drop("compared", "count_difference")) == [
        ("count", 1, 2, 2, 2, 0),
        ("extra", 0, 1, None, 1, None),
        ("sum", 1, 1, 1, Decimal("1.02"), 2 * CENT),
    ]


def test_empty_control_table_has_zero_row_count(amounts):
    actual_df = amounts("amount", ("a", 1))
    mismatches_df = reconcile_totals(
        actual_df, {"same": actual_df, "it's empty": amounts("amount")}, None, CENT
    )
    assert sorted_rows(mismatches_df) == [("it's empty", 1, 0, None, None, 1, None)]


@pytest.mark.parametrize("count", [0, 3])
def test_warehouse_table_is_scanned_once_for_any_number_of_controls(
    spark, amounts, count
):
    controls = {
        f"off by {offset}": amounts("id", ("a", offset)) for offset in range(count)
    }
    mismatches_df = reconcile_totals(spark.range(1), controls, "id", CENT)
    assert explain_plan(mismatches_df).count("Range") == 1
    assert sorted_rows(mismatches_df, "compared", "total_difference") == [
        (f"off by {offset}", offset) for offset in range(1, count)
    ]
