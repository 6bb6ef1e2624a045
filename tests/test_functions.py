"""Tests for column expressions against hand-calculated results."""

from datetime import datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from forecourt.functions import keys, money, text, times


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies a column function to the given rows and collects the results in order."""

    def run(function, schema, *rows):
        df = frame(schema, *rows)
        return [row[0] for row in df.select(function(*df.columns)).collect()]

    return run


def amounts(*pairs):
    rows = [
        tuple(None if value is None else Decimal(value) for value in pair)
        for pair in pairs
    ]
    return ("a decimal(20,2), b decimal(20,2)", *rows)


@pytest.mark.parametrize(
    ("function", "raw", "clean"),
    [
        (text.normalize_text, "  Ana \t\r\n\x0b\x0c Lima ", "Ana Lima"),
        (text.normalize_text, " \t ", None),
        (text.normalize_text, None, None),
        (text.normalize_text, " José ", " José "),
        (text.safe_trim, " Rua  A\t ", "Rua  A\t"),
        (text.safe_trim, "   ", None),
        (text.normalize_upper, " coupé  gt ", "COUPÉ GT"),
    ],
)
def test_text_is_normalized(evaluate, function, raw, clean):
    assert evaluate(function, "raw string", (raw,)) == [clean]


def test_surrogate_key_uses_placeholder_for_nulls(evaluate):
    hashes = evaluate(
        keys.surrogate_key, "a string, b bigint", ("é", 1), (None, 1), ("", None)
    )
    assert hashes == [
        md5(raw_key.encode()).hexdigest() for raw_key in ("é-1", "_null_-1", "-_null_")
    ]


def test_concat_strict_returns_null_if_any_input_is_null(evaluate):
    actual = evaluate(
        lambda a, b: keys.concat_strict("|", a, b),
        "a string, b string",
        ("A", "x"),
        ("A", None),
    )
    assert actual == ["A|x", None]


def test_modified_at_returns_latest_timestamp(evaluate):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 1, microsecond=1)
    rows = [(early, late), (late, early), (None, early), (None, None)]
    actual = evaluate(times.modified_at, "a timestamp_ntz, b timestamp_ntz", *rows)
    assert actual == [late, late, early, times.MIN_TIMESTAMP]


def test_timestamp_ntz_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 9, 8, 0, 30, 0, 1)
    month_end = times.timestamp_ntz_lit(datetime(2024, 12, 31, 23, 59, 59))
    row = (
        spark.range(1)
        .select(times.timestamp_ntz_lit(dst_gap_time), times.month_key(month_end))
        .first()
    )
    assert tuple(row) == (dst_gap_time, "2024-12")


def test_to_money_rounds_half_away_from_zero(evaluate):
    rows = [(Decimal(value),) for value in ("1.005", "-1.005", "0.004")]
    assert evaluate(money.to_money, "a decimal(10,3)", *rows) == [
        Decimal("1.01"),
        Decimal("-1.01"),
        0,
    ]


def test_to_money_raises_on_overflow(evaluate):
    with pytest.raises(ArithmeticException):
        evaluate(money.to_money, "a decimal(12,3)", (Decimal(100_000_000),))


def test_percentage_change_is_null_when_previous_is_zero_or_null(evaluate):
    assert evaluate(
        money.percentage_change, *amounts((150, 100), (150, 0), (150, None))
    ) == [0.5, None, None]


def test_money_ratio_returns_same_double_for_equal_fractions(evaluate):
    assert 0.1 / 0.3 != 0.7 / 2.1
    assert evaluate(
        money.money_ratio, *amounts(("0.10", "0.30"), ("0.70", "2.10"))
    ) == [1 / 3, 1 / 3]


def test_discounts_are_calculated_and_classified(evaluate):
    def build_measures(list_price, paid):
        return F.struct(*money.discount_measures(list_price, paid).values())

    actual = evaluate(
        build_measures,
        *amounts((100, 90), (100, 100), (100, 110), (None, 90), (100, None), (0, 5)),
    )
    assert [tuple(row) for row in actual] == [
        (10, 0.1, "discount"),
        (0, 0.0, "none"),
        (-10, -0.1, "surcharge"),
        (None, None, None),
        (None, None, "none"),
        (-5, None, "surcharge"),
    ]


@pytest.mark.parametrize(
    ("null_as_zero", "verdicts"),
    [(False, [False, True, None]), (True, [False, True, True])],
)
def test_tolerance_is_inclusive(evaluate, null_as_zero, verdicts):
    def exceeds(left, right):
        return money.exceeds_tolerance(
            left, right, Decimal("0.01"), null_as_zero=null_as_zero
        )

    assert (
        evaluate(exceeds, *amounts(("1.00", "1.01"), ("1.02", "1.00"), (None, 5)))
        == verdicts
    )
