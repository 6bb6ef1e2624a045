"""Tests for record deduplication, incremental filtering and SCD Type 2 history."""

from datetime import datetime, timedelta

import pytest

from forecourt.functions.times import MIN_TIMESTAMP
from forecourt.operators.incremental import load_limit, modified_since
from forecourt.operators.versions import dedup_latest, filter_new_or_updated
from forecourt.plans.snapshots import merge_snapshots, versions_as_of
from forecourt.storage.table import Table
from tests.comparison import sorted_rows

NOON = datetime(2025, 1, 1, 12)
LATER = NOON + timedelta(microseconds=1)
LOOKBACK = timedelta(minutes=5)
VERSIONS_SCHEMA = "id int, name string, size int, modified_at timestamp_ntz"
CHANGES_SCHEMA = "id int, created_at timestamp_ntz, updated_at timestamp_ntz"
JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))


@pytest.mark.parametrize("arrange", [list, reversed])
def test_dedup_keeps_latest_version_and_breaks_ties_by_smallest_values(frame, arrange):
    expected_rows = [
        (1, None, None, LATER),
        (2, "Zeca", 9, NOON),
        (3, "a", 1, NOON),
        (4, "z", 1, NOON),
    ]
    superseded_rows = [
        (1, "a", 1, NOON),
        (2, "Álvaro", 1, NOON),
        (2, None, 0, NOON),
        (3, "a", None, NOON),
        (4, "a", 1, None),
    ]
    rows = arrange(
        [*expected_rows, *superseded_rows, expected_rows[2], (None, "a", 1, LATER)]
    )
    assert (
        sorted_rows(dedup_latest(frame(VERSIONS_SCHEMA, *rows), ["id"]))
        == expected_rows
    )


def test_filter_keeps_only_new_keys_and_superseding_versions(frame):
    stored_df = frame(VERSIONS_SCHEMA, *((key, "m", 1, NOON) for key in range(1, 6)))
    expected_rows = [
        (1, "z", 1, LATER),
        (2, "a", 1, NOON),
        (6, None, None, MIN_TIMESTAMP),
    ]
    ignored_rows = [(3, "m", 1, NOON), (4, None, 1, NOON), (5, "a", 1, MIN_TIMESTAMP)]
    result_df = filter_new_or_updated(
        frame(VERSIONS_SCHEMA, *expected_rows, *ignored_rows), stored_df, ["id"]
    )
    assert sorted_rows(result_df.drop("replaces")) == expected_rows
    assert sorted_rows(result_df, "id", "replaces.name") == [
        (1, "m"),
        (2, "m"),
        (6, None),
    ]


def test_lookback_cutoff_is_inclusive(frame):
    cutoff = load_limit(NOON, LOOKBACK)
    before_cutoff = cutoff - timedelta(microseconds=1)
    changes_df = frame(
        CHANGES_SCHEMA,
        (1, None, cutoff),
        (2, cutoff, before_cutoff),
        (3, before_cutoff, before_cutoff),
        (4, None, None),
    )
    assert cutoff == NOON - LOOKBACK
    assert sorted_rows(modified_since(changes_df, cutoff), "id") == [(1,), (2,)]


def test_initial_load_includes_rows_with_null_timestamps(frame):
    cutoff = load_limit(None, LOOKBACK)
    assert sorted_rows(
        modified_since(frame(CHANGES_SCHEMA, (1, None, None), (2, NOON, None)), cutoff),
        "id",
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    "merged_up_to",
    [[MARCH], [JANUARY, FEBRUARY, MARCH], [FEBRUARY, MARCH, JANUARY, MARCH]],
)
def test_history_is_independent_of_snapshot_merge_order(
    spark, frame, tmp_path, merged_up_to
):
    snapshots = [
        *(
            ("moves", valid_from, bound, "")
            for valid_from, bound in ((JANUARY, None), (FEBRUARY, 5), (MARCH, None))
        ),
        *(
            ("is edited", valid_from, 1, str(valid_from.month))
            for valid_from in (JANUARY, FEBRUARY, MARCH)
        ),
        *(("is away", valid_from, 2, "") for valid_from in (JANUARY, MARCH)),
        ("is dropped", FEBRUARY, 3, ""),
    ]
    history = Table(spark, str(tmp_path), "valid_to")
    for as_of in merged_up_to:
        available_rows = [row for row in snapshots if row[1] <= as_of]
        schema = "band string, valid_from timestamp_ntz, bound int, note string"
        merge_snapshots(
            history, frame(schema, *available_rows), "band", ["bound"], as_of
        )

    assert sorted_rows(history.read().drop("version_id")) == [
        ("is away", JANUARY, None, 2, ""),
        ("is dropped", FEBRUARY, None, 3, ""),
        ("is edited", JANUARY, None, 1, "1"),
        ("moves", JANUARY, FEBRUARY, None, ""),
        ("moves", FEBRUARY, MARCH, 5, ""),
        ("moves", MARCH, None, None, ""),
    ]
    assert not any("valid_to=2" in folder for folder in history.unused_folders())
    assert len(set(sorted_rows(history.read(), "version_id"))) == 6
    assert sorted_rows(versions_as_of(history.read(), FEBRUARY), "bound") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
