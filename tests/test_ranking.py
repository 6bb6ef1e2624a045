"""Tests for ranking, top-k selection and period-over-period comparisons."""

import random
from decimal import Decimal

import pytest

from forecourt.operators.periods import growth, filter_latest_period, share_of_total
from forecourt.operators.ranking import rank_within_groups, top_k_with_ties, top_label
from tests.comparison import assert_same_rows, money, sorted_rows

AMOUNTS_SCHEMA = "month string, id int, amount decimal(20,2)"


def amounts(*rows):
    return (
        AMOUNTS_SCHEMA,
        *((month, key, money(amount)) for month, key, amount in rows),
    )


@pytest.mark.parametrize(
    ("kind", "convert", "descending", "rows_per_task"),
    [
        ("decimal(20,2)", Decimal, True, 10_000),
        ("decimal(20,2)", Decimal, True, 25),
        ("decimal(20,2)", lambda value: 10**17 + Decimal(value) / 100, True, 25),
        ("double", lambda value: value / 7, False, 3),
        ("double", lambda value: None, True, 25),
    ],
)
def test_rank_within_groups_matches_brute_force_rank(
    frame, kind, convert, descending, rows_per_task
):
    rng = random.Random(3)
    values = [
        rng.choice([None, convert(7), convert(rng.randint(-90, 90))])
        for _ in range(400)
    ]
    rows = [
        (row_id, rng.choice(["a", "a", "b", None]), value)
        for row_id, value in enumerate(values)
    ]

    def sort_key(value):
        return (value is None, value or 0)

    def compute_expected_rank(group, value):
        sort_keys = [
            sort_key(other_value)
            for _, other_group, other_value in rows
            if other_group == group
        ]
        return 1 + sum(
            key > sort_key(value) if descending else key < sort_key(value)
            for key in sort_keys
        )

    df = frame(f"id int, team string, value {kind}", *rows)
    ranked_df = rank_within_groups(
        df,
        ["team"],
        "value",
        "rank",
        descending=descending,
        rows_per_task=rows_per_task,
    )
    assert_same_rows(
        sorted_rows(ranked_df),
        [(*row, compute_expected_rank(*row[1:])) for row in rows],
    )


def test_rank_within_groups_handles_empty_input(frame):
    assert (
        sorted_rows(
            rank_within_groups(frame(AMOUNTS_SCHEMA), ["month"], "amount", "rank")
        )
        == []
    )


def test_top_k_keeps_ties_and_ranks_nulls_first(frame):
    rows = [("01", key, amount) for key, amount in enumerate((9, 8, 7, 7, 7, 6))]
    rows += [(None, key, amount) for key, amount in enumerate((None, None, 5, 4))]
    top_k_df = top_k_with_ties(frame(*amounts(*rows)), ["month"], "amount", 3, "rank")
    assert sorted_rows(top_k_df, "month", "rank") == [
        (None, 1),
        (None, 1),
        (None, 3),
        ("01", 1),
        ("01", 2),
        *[("01", 3)] * 3,
    ]


def test_top_label_sums_scores_per_label_and_breaks_ties_by_name(frame):
    scores_df = frame(
        "month int, name string, score int",
        *[(1, "X", 2), (1, "X", 2), (1, "Y", 3)],
        *[(2, None, 1), (2, "b", 1), (2, "a", 1)],
        *[(3, None, 2), (3, "a", 1)],
        *[(4, "a", 9), (4, "b", None)],
    )
    assert sorted_rows(top_label(scores_df, ["month"], "name", "score", "top")) == [
        (1, "X"),
        (2, "a"),
        (3, None),
        (4, "b"),
    ]


def test_growth_skips_missing_months(frame):
    monthly_df = frame(
        *amounts(
            ("01", 1, 100), ("03", 1, 150), (None, 1, 300), ("01", 2, 0), ("02", 2, 5)
        )
    )
    assert sorted_rows(
        monthly_df.select("id", "month", growth("amount", "month", ["id"]))
    ) == [
        (1, None, 1.0),
        (1, "01", None),
        (1, "03", 0.5),
        (2, "01", None),
        (2, "02", None),
    ]


def test_share_is_null_for_zero_total_or_null_amount(frame):
    monthly_df = frame(
        *amounts(
            (None, 1, 1), (None, 2, 3), (None, 3, None), ("01", 4, 5), ("01", 5, -5)
        )
    )
    shares_df = share_of_total(monthly_df, "month", "amount", "share")
    assert sorted_rows(shares_df, "id", "share") == [
        (1, 0.25),
        (2, 0.75),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_latest_period_is_never_null(frame):
    assert sorted_rows(
        filter_latest_period(
            frame(*amounts(("01", 1, 1), ("02", 2, 1), (None, 3, 1))), "month"
        ),
        "id",
    ) == [(2,)]
    assert (
        sorted_rows(filter_latest_period(frame(*amounts((None, 1, 1))), "month")) == []
    )
