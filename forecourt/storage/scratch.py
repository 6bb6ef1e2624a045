"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forecourt.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Codec for full rows. Key-only data uses the session default, since Spark bases broadcast decisions on file size.
COMPACT_CODEC = "zstd"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the checkpoint directory. It is deleted when the application exits."""
    return Folder(spark, _checkpoint_root(spark)).create_temporary(prefix)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    Downstream steps can then reuse it with column pruning and no recomputation, and Spark knows its actual size.
    """
    return _materialize_in(
        create_scratch_folder(rows.sparkSession, "step"), rows, compression
    )


@contextmanager
def staged(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up after the ``with`` block so long jobs do not accumulate scratch files."""
    with Folder(rows.sparkSession, _checkpoint_root(rows.sparkSession)).borrowed(
        "step"
    ) as folder:
        yield _materialize_in(folder, rows, compression)


def _materialize_in(
    folder: str, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()
