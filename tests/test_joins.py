"""Tests for equi-joins, band joins and the as-of join."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.operators import joins
from forecourt.operators.as_of import as_of_join
from forecourt.operators.bands import band_join
from tests.comparison import assert_same_rows, sorted_rows


@pytest.fixture
def children(frame):
    return frame("id int, key int", (1, 10), (2, 10), (3, 99), (4, None))


@pytest.fixture
def parents(frame):
    return frame("key int, label string", (10, "ten"), (20, "twenty"), (None, "none"))


def test_lookup_join_keeps_unmatched_rows(children, parents):
    assert sorted_rows(joins.lookup_join(children, parents, "key"), "id", "label") == [
        (1, "ten"),
        (2, "ten"),
        (3, None),
        (4, None),
    ]


def test_lookup_join_matches_null_keys_when_enabled(children, parents):
    assert (4, None, "none") in sorted_rows(
        joins.lookup_join(children, parents, "key", match_nulls=True)
    )


def test_flatten_hierarchy_returns_null_ancestors_for_missing_parent(
    frame, children, parents
):
    grandparents = frame("label string, colour string", ("ten", "red"), (None, "never"))
    flattened_df = joins.flatten_hierarchy(
        children, (parents, "key", ["label"]), (grandparents, "label", ["colour"])
    )
    assert sorted_rows(flattened_df, "id", "colour") == [
        (1, "red"),
        (2, "red"),
        (3, None),
        (4, None),
    ]


def test_unmapped_values_use_fallback(children, parents):
    mapped_df = joins.map_with_fallback(
        children, parents, "key", {"label": F.col("key").cast("string")}
    )
    assert sorted_rows(mapped_df, "id", "label") == [
        (1, "ten"),
        (2, "ten"),
        (3, "99"),
        (4, None),
    ]


def test_orphans_include_null_keys(children, parents):
    assert sorted_rows(joins.orphans(children, parents, "key")) == [(3, 99), (4, None)]


def test_semi_join_ignores_duplicate_and_null_keys(frame, children):
    keys_df = frame("key int", (10,), (10,), (None,), (100,))
    assert sorted_rows(joins.semi_join_keys(children, keys_df)) == [(1, 10), (2, 10)]
    assert sorted_rows(joins.semi_join_keys(children, frame("key int"))) == []


def test_full_outer_join_matches_builtin_join(children, parents):
    expected = sorted_rows(children.join(parents, "key", "full"), "id", "key", "label")
    assert sorted_rows(joins.full_outer_join(children, parents, "key")) == expected


def test_band_join_matches_brute_force_search(frame):
    rng, cent = random.Random(1), Decimal("0.01")
    bounds = [
        Decimal(bound) for bound in (-5000, -1, 0, 1, 3, 1023, 1024, 300_000, 400_000)
    ]
    bands = [
        (priority, rng.choice(bounds), rng.choice(bounds)) for priority in range(8)
    ] + [(8, Decimal(400_000) + cent, None)]
    prices = [
        None,
        Decimal("99999999.99"),
        *(bound + offset for bound in bounds for offset in (-cent, 0, cent)),
    ]

    def find_expected_band(price):
        matches = (
            priority
            for priority, low, high in bands
            if low <= price and (high is None or price <= high)
        )
        return None if price is None else min(matches, default=None)

    joined_df = band_join(
        frame("price decimal(10,2)", *zip(prices)),
        frame("number int, low decimal(10,2), high decimal(10,2)", *bands),
        "price",
        "low",
        "high",
        priority="number",
        columns=["number"],
    )
    assert_same_rows(
        sorted_rows(joined_df), [(price, find_expected_band(price)) for price in prices]
    )


@pytest.mark.parametrize("block_size", [128, 4])
def test_as_of_join_matches_brute_force_search(frame, block_size):
    rng = random.Random(2)
    timestamps = [
        datetime(2024, 1, 1) + timedelta(microseconds=offset) for offset in range(90)
    ]
    versions = [
        (1, ts, rng.choice([None, *range(9)])) for ts in rng.sample(timestamps[5:], 40)
    ]
    versions += [(2, timestamps[30], 7), (None, timestamps[0], 8), (2, None, 9)]
    events = [(key, ts) for key in (1, 2, 3, None) for ts in (None, *timestamps)]

    def find_expected_value(key, event_ts):
        matches = [
            row
            for row in versions
            if key and event_ts and row[0] == key and row[1] and row[1] <= event_ts
        ]
        return max(matches)[2] if matches else None

    joined_df = as_of_join(
        frame("key int, moment timestamp_ntz", *events),
        frame("key int, since timestamp_ntz, value int", *versions),
        ["key"],
        "moment",
        "since",
        ["value"],
        block_size=block_size,
    )
    assert_same_rows(
        sorted_rows(joined_df),
        [(*event, find_expected_value(*event)) for event in events],
    )
