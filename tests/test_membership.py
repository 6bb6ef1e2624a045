"""Tests for duplicate key detection and approximate key membership filtering."""

import pytest

from forecourt.operators.membership import might_match_keys
from forecourt.operators.versions import find_duplicate_keys
from tests.comparison import sorted_rows

ROWS = 100_000


@pytest.mark.parametrize(("max_bits", "most_others"), [(1 << 27, 2_000), (1, 30_000)])
def test_bitmap_filter_has_no_false_negatives_at_any_size(spark, max_bits, most_others):
    df = spark.range(-ROWS // 2, ROWS // 2)
    filtered_df = df.where(might_match_keys(df.where("id % 10 = 0"), ROWS, max_bits))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    ).first()
    assert true_positives == ROWS // 10
    assert false_positives < most_others


def test_empty_key_set_matches_no_rows(spark):
    assert spark.range(10).where(might_match_keys(spark.range(0), 10)).count() == 0


@pytest.mark.parametrize(
    ("kind", "single", "repeated"),
    [
        ("bigint", [0, 15, -16, -17], [-(2**63), -1, 1, 16, 2**63 - 1]),
        ("smallint", [0], [-(2**15), 2**15 - 1]),
        ("string", ["1"], ["", "01"]),
    ],
)
def test_find_duplicate_keys_preserves_type_and_excludes_nulls(
    frame, kind, single, repeated
):
    df = frame(
        f"id {kind}",
        *((key,) for key in [None, None, *single, *repeated, *repeated, repeated[0]]),
    )
    duplicates_df = find_duplicate_keys(df, "id")
    assert duplicates_df.dtypes == df.dtypes
    assert sorted(sorted_rows(duplicates_df)) == [(key,) for key in repeated]
