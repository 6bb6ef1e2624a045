"""Table writes are atomic, and upserts rewrite only the affected partitions."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from forecourt.frames import TableNotFoundError
from forecourt.storage.folder import Folder
from forecourt.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    staged,
)
from forecourt.storage.table import SchemaMismatchError, Table
from tests.comparison import sorted_rows

SALES_SCHEMA = "id bigint, month string, note string"
EXISTING_ROWS = [
    (1, "2024-01", "old"),
    (2, "2024-02", "old"),
    (3, "2024-02", "old"),
    (4, None, "old"),
]


@pytest.fixture
def monthly(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "monthly"), "month", sort_by=["id"])
    table.replace(frame(SALES_SCHEMA, *EXISTING_ROWS))
    return table


@pytest.fixture(params=["month", None])
def table(request, spark, frame, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "Ana's table 100%"),
        request.param,
        view="global_temp.under_test",
    )
    table.replace(frame(SALES_SCHEMA, *EXISTING_ROWS))
    return table


def test_table_does_not_exist_before_first_write(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), "month")
    with pytest.raises(TableNotFoundError):
        table.read()
    table.upsert(frame(SALES_SCHEMA), ["id"])
    assert table.read().dtypes == frame(SALES_SCHEMA).dtypes
    table.upsert(frame(SALES_SCHEMA, *EXISTING_ROWS), ["id"])
    assert sorted_rows(table.read()) == EXISTING_ROWS


def test_upsert_replaces_rows_across_partitions_and_keeps_batch_duplicates(
    spark, table, frame
):
    batch = [
        (1, "2024-02", None),
        (4, "a/b: c", "new"),
        (5, None, "new"),
        (5, None, "new"),
    ]
    for _ in range(2):
        table.upsert(
            frame(SALES_SCHEMA, *batch), ["id"], delete=frame("id bigint", (3,))
        )
        assert sorted_rows(Table(spark, table.location).read()) == [
            batch[0],
            EXISTING_ROWS[1],
            *batch[1:],
        ]


def test_view_exposes_current_rows_to_another_session(spark, table, frame):
    other_session = spark.newSession()
    assert sorted_rows(other_session.table(table.view)) == EXISTING_ROWS
    for rows in ([(4, None, "new")], [], [(1, "2024-01", "new")]):
        table.upsert(frame(SALES_SCHEMA, *rows), ["id"], delete=table.read())
        assert (
            sorted_rows(other_session.table(table.view)),
            other_session.table(table.view).dtypes,
        ) == (rows, frame(SALES_SCHEMA).dtypes)


def test_direct_parquet_read_fails_instead_of_returning_duplicates(spark, table, frame):
    table.replace(frame(SALES_SCHEMA, *EXISTING_ROWS))
    for reader in (
        spark.read,
        spark.read.schema(SALES_SCHEMA),
        spark.read.option("recursiveFileLookup", True),
    ):
        with pytest.raises(Py4JJavaError, match="not a Parquet file"):
            reader.parquet(table.location).collect()


def test_failed_write_leaves_table_unchanged(table, frame):
    failing_df = table.read().withColumn(
        "note", F.when(F.col("id") == 3, F.raise_error("boom")).otherwise("new")
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df)
    with pytest.raises(Exception, match="boom"):
        table.upsert(failing_df, ["id"], notes={"done": True})
    assert sorted_rows(table.read()) == EXISTING_ROWS
    assert table.version().notes == {}


def test_upsert_rewrites_only_old_and_new_partitions_of_moved_row(monthly, frame):
    before_df = monthly.read()
    monthly.upsert(frame(SALES_SCHEMA, (2, "2024-03", "new")), ["id"])

    assert monthly.rewritten_since(1) == {"2024-02", "2024-03"}
    assert len(set(before_df.inputFiles()) & set(monthly.read().inputFiles())) == 2
    assert [Path(folder).name for folder in monthly.unused_folders()] == [
        "month=2024-02"
    ]
    assert sorted_rows(before_df) == EXISTING_ROWS


def test_partition_stays_one_sorted_file_and_is_dropped_when_empty(monthly, frame):
    for key in (9, 1, 0):
        monthly.upsert(frame(SALES_SCHEMA, (key, "2024-02", "new")), ["id"])
    assert [row.id for row in monthly.read_partitions(["2024-02"]).collect()] == [
        0,
        1,
        2,
        3,
        9,
    ]
    assert len(monthly.version().folders) == len(monthly.read().inputFiles()) == 2


def test_new_and_rewritten_files_use_zstd_compression(table, frame):
    table.upsert(frame(SALES_SCHEMA, (2, "2024-03", "new")), ["id"])
    assert {Path(file).suffixes[-2] for file in table.read().inputFiles()} == {".zstd"}


def test_high_water_mark_tracks_max_change_time_of_current_rows(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), "month", change_time="at")
    schema = "id int, month string, at timestamp_ntz"
    timestamps = [datetime(2025, 1, day, microsecond=day) for day in (1, 2, 3)]
    table.replace(frame(schema))
    assert table.high_water_mark() is None
    table.upsert(
        frame(schema, (1, None, timestamps[1]), (2, "2024-01", timestamps[2])), ["id"]
    )
    assert table.high_water_mark() == timestamps[2]
    table.upsert(frame(schema, (2, "2024-01", timestamps[0])), ["id"])
    assert table.high_water_mark() == timestamps[1]


def test_latest_version_is_found_without_directory_listing(spark, monthly, monkeypatch):
    monkeypatch.delattr(Folder, "glob")
    for version_number in range(2, 20):
        monthly.annotate({"step": version_number})
        assert Table(spark, monthly.location).version().notes == {
            "step": version_number
        }


def test_schema_change_requires_full_refresh(table, frame):
    extra_column_df = frame(f"{SALES_SCHEMA}, extra int", (1, "2024-01", "new", 1))
    with pytest.raises(
        SchemaMismatchError, match="table 100% differ in extra:int; run a full refresh"
    ):
        table.upsert(extra_column_df, ["id"])
    table.replace(extra_column_df)
    assert sorted_rows(table.read()) == [(1, "2024-01", "new", 1)]


def test_concurrent_writer_cannot_overwrite_published_version(table, frame):
    stale_version = table.version()
    table.upsert(frame(SALES_SCHEMA, (9, None, "first")), ["id"])
    with pytest.raises(FileExistsError):
        table.publish(stale_version.followed_by({}))
    assert table.read().count() == 5


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        files = [Path.from_uri(file) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cluster_requires_shared_checkpoint_directory():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "step"
        )
