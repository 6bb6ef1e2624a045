"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a path that it is reading, and a failed overwrite loses both the old and the new data.
Each write therefore goes to a new folder, then commits a small manifest listing each partition's current folder::

    <table>/version-0000000002.json
    <table>/_data/_write=<id>/month=2024-03/part-00000-<id>.parquet

Readers use the latest manifest or the table's catalog view. Reading ``<table>`` directly as Parquet fails, so
superseded rows are never counted by mistake. Files are never modified, moved or deleted, which also suits object
stores. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.frames import TableNotFoundError, from_records, union_all
from forecourt.operators.joins import has_only_broadcast_joins, filter_by_key_range
from forecourt.storage.folder import Folder
from forecourt.storage.scratch import COMPACT_CODEC, staged
from forecourt.storage.views import parquet_relation_sql, publish_view

# A partition value as a string. An unpartitioned table has a single partition, None.
Partition = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A merge compacts files below this size together with their partition's new rows, so small files do not accumulate.
_SMALL_FILE_BYTES = 256 * 1024

# Minimum number of rows a task needs in a partition to write its own file for them.
_SMALL_FILE_ROWS = 2_000


class SchemaMismatchError(ValueError):
    """Raised when the schema of incoming rows does not match the table schema."""


@dataclass(frozen=True)
class Version:
    """The manifest of a table after one commit. Version 0 means the table does not exist yet.

    ``folders`` maps each partition folder to its maximum change timestamp, if the table tracks one.
    ``notes`` holds commit metadata, which lets a job record its progress atomically with its data.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def followed_by(
        self, folders: dict[str, str | None], notes: Mapping | None = None
    ) -> "Version":
        """Return the next version, with the same schema and partitioning."""
        return replace(
            self,
            number=self.number + 1,
            folders=folders,
            notes={**self.notes, **(notes or {})},
        )


class Table:
    """A versioned Parquet table stored in a folder.

    Args:
        partition_by: The partition column. Empty strings in this column are stored as null.
        sort_by: The columns to sort by within each partition's files.
        change_time: The timestamp column whose maximum `high_water_mark` returns.
        view: The name of a SQL view over the table, updated on every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        *,
        sort_by: Sequence[str] = (),
        change_time: str | None = None,
        view: str | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.change_time = change_time
        self.view = view
        self._folder = Folder(spark, location)
        self._newest_seen = 0
        self._last_read: tuple[int, DataFrame] | None = None

    @property
    def location(self) -> str:
        return self._folder.location

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the manifest of the given version, defaulting to the latest."""
        number = self._newest_number() if number is None else number
        return (
            Version(**json.loads(self._folder.read_text(_version_file_name(number))))
            if number
            else Version()
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        number = self._newest_number()
        cached = self._last_read
        if not number:
            raise TableNotFoundError(self.location)
        if cached is None or cached[0] != number:
            version = self.version(number)
            cached = self._last_read = (number, self._scan(version, version.folders))
        return cached[1]

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        version = self.version()
        return self._scan(
            version,
            [
                folder
                for folder in version.folders
                if _parse_partition_folder(folder) in partitions
            ],
        )

    def read_version(self, number: int) -> DataFrame:
        """Read an earlier version. Fails if a retention job has removed its data."""
        version = self.version(number)
        if not all(map(self._folder.exists, version.folders)):
            raise TableNotFoundError(f"version {number} of {self.location}")
        return self._scan(version, version.folders)

    def high_water_mark(self) -> datetime | None:
        """Return the maximum ``change_time`` using only the manifest, or None if the table is empty."""
        return max(
            (
                datetime.fromisoformat(ts)
                for ts in self.version().folders.values()
                if ts
            ),
            default=None,
        )

    def partitions_of(self, *dfs: DataFrame) -> set[Partition]:
        """Return the distinct partition values in the given DataFrames."""
        column = self.version().partition_by
        if column is None:
            return {None}
        values_df = union_all(df.select(_to_partition_value(column)) for df in dfs)
        return {value for (value,) in values_df.distinct().collect()}

    def lies_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return _in_partitions(self.version().partition_by, partitions)

    def rewritten_since(self, number: int) -> set[Partition]:
        """Return the partitions written or removed since the given version."""
        return set(
            map(
                _parse_partition_folder,
                self.version(number).folders.keys() ^ self.version().folders.keys(),
            )
        )

    def replace(
        self, df: DataFrame, notes: Mapping | None = None, *, gathered: bool = False
    ) -> None:
        """Overwrite the table with ``df``, discarding the previous schema and notes.

        Set ``gathered`` if each partition's rows are already colocated in a few tasks. This skips the rebalance,
        unless the plan has a non-broadcast join that would redistribute them.
        """
        empty_version = Version(
            self._newest_number(), df.schema.jsonValue(), self.partition_by
        )
        self.publish(
            empty_version.followed_by(self._write(empty_version, df, gathered), notes)
        )

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        notes: Mapping | None = None,
        *,
        gathered: bool = False,
    ) -> None:
        """Overwrite the given partitions, and any others present in ``df``, with its rows. See `replace`."""
        base = self._base_for(df)
        written = self._write(base, df, gathered)
        replaced = {*partitions, *map(_parse_partition_folder, written)}
        retained = {
            folder: ts
            for folder, ts in base.folders.items()
            if _parse_partition_folder(folder) not in replaced
        }
        self.publish(base.followed_by(retained | written, notes))

    def upsert(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        *,
        delete: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Delete the rows whose key appears in ``batch`` or ``delete``, then insert all of ``batch``.

        The batch always takes precedence and is not deduplicated; null keys never match. Only affected partitions
        are rewritten, and only the key columns are scanned to find them. The table is created if needed.

        The matched keys are staged first. They are usually far fewer than the batch's keys, and knowing their size
        lets Spark broadcast them instead of shuffling the retained rows.
        """
        base = self._base_for(batch)
        if not base.number:
            self.replace(batch, notes)
            return
        with staged(batch, COMPACT_CODEC) as incoming:
            delete_keys = union_all(
                df.select(*keys) for df in (incoming, delete) if df is not None
            ).distinct()
            matched = filter_by_key_range(self.read(), delete_keys).join(
                delete_keys, list(keys), "left_semi"
            )
            with staged(
                matched.select(*dict.fromkeys(filter(None, [*keys, base.partition_by])))
            ) as deletes:
                self.merge(
                    self.partitions_of(incoming, deletes),
                    deletes.select(*keys).distinct(),
                    incoming,
                    notes,
                )

    def merge(
        self,
        partitions: Collection[Partition],
        deletes: DataFrame,
        incoming: DataFrame,
        notes: Mapping | None = None,
    ) -> None:
        """Delete the rows matching the keys in ``deletes`` and insert ``incoming``.

        All affected rows must be in ``partitions``. If the keys can be broadcast, only ``incoming`` and rows from
        small files are shuffled. Larger files are rewritten by the tasks that read them.
        """
        base = self.version()
        folders = [
            folder
            for folder in base.folders
            if _parse_partition_folder(folder) in partitions
        ]

        def read_retained(paths: Collection[str]) -> DataFrame:
            return self._scan(base, paths).join(deletes, deletes.columns, "left_anti")

        sizes = {
            file: size
            for folder in folders
            for file, size in self._folder.file_sizes(folder).items()
        }
        large_files = {
            file for file, size in sizes.items() if size >= _SMALL_FILE_BYTES
        }
        if (
            base.partition_by
            and large_files
            and has_only_broadcast_joins(unshuffled := read_retained(large_files))
        ):
            shuffled = rebalance_by(
                incoming.unionByName(read_retained(sizes.keys() - large_files)),
                base.partition_by,
            )
            self.replace_partitions(
                partitions, shuffled.unionByName(unshuffled), notes, gathered=True
            )
        else:
            self.replace_partitions(
                partitions, incoming.unionByName(read_retained(folders)), notes
            )

    def delete(self, deletes: DataFrame, keys: Sequence[str]) -> None:
        """Delete the rows identified by ``keys`` and the partition column. Other partitions are not rewritten."""
        self.merge(
            self.partitions_of(deletes), deletes.select(*keys), self.read().limit(0)
        )

    def annotate(self, notes: Mapping) -> None:
        """Update the notes of an existing table in a metadata-only commit."""
        base = self.version()
        self.publish(base.followed_by(base.folders, notes))

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and uncommitted writes, for a retention job to remove between loads."""
        current = self.version().folders
        in_use = {*current, *(folder.rpartition("/")[0] for folder in current)}
        write_dirs = self._folder.glob("_data/*")
        subdirs = [
            path
            for parent in in_use.intersection(write_dirs)
            for path in self._folder.glob(f"{parent}/*=*")
        ]
        return [
            f"{self.location}/{folder}"
            for folder in sorted({*write_dirs, *subdirs} - in_use)
        ]

    def publish(self, version: Version) -> None:
        """Commit a version. This is the only step of a write that is visible to readers."""
        self._folder.publish_text(
            _version_file_name(version.number), json.dumps(asdict(version), indent=1)
        )
        if self.view:
            self.register()

    def register(self) -> None:
        """Point the table's view at the current folders."""
        version = self.version()
        if not version.number:
            raise TableNotFoundError(self.location)
        columns = [
            f"CAST({f'`{col.name}`' if version.folders else 'NULL'} AS {col.dataType.simpleString()}) `{col.name}`"
            for col in StructType.fromJson(version.schema)
        ]
        files = parquet_relation_sql(
            f"{self.location}/{{{','.join(version.folders)}}}",
            base=f"{self.location}/_data",
        )
        source = f"FROM {files}" if version.folders else "WHERE false"
        publish_view(self.spark, self.view, f"SELECT {', '.join(columns)} {source}")

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers have no gaps, so no listing is needed."""
        number, step = self._newest_seen, 1
        while self._folder.exists(_version_file_name(number + step)):
            number, step = number + step, step * 2
        while step := step // 2:
            if self._folder.exists(_version_file_name(number + step)):
                number += step
        self._newest_seen = number
        return number

    def _base_for(self, df: DataFrame) -> Version:
        """Return the base version for writing ``df``, after validating that the schemas match."""
        base = self.version()
        if not base.number:
            return Version(0, df.schema.jsonValue(), self.partition_by)
        schemas = StructType.fromJson(base.schema), df.schema
        expected, actual = (
            [column.simpleString() for column in schema] for schema in schemas
        )
        if expected != actual:
            mismatch = (
                ", ".join(sorted(set(expected) ^ set(actual)))
                or "the order of the columns"
            )
            raise SchemaMismatchError(
                f"The new rows of {self.location} differ in {mismatch}; run a full refresh"
            )
        return base

    def _write(
        self, base: Version, df: DataFrame, gathered: bool
    ) -> dict[str, str | None]:
        """Write ``df`` to a new folder and return its entries for `Version.folders`."""
        write_dir = f"_data/_write=w{uuid4().hex}"
        partition_cols = [base.partition_by] if base.partition_by else []
        if partition_cols:
            if not (gathered and has_only_broadcast_joins(df)):
                df = rebalance_by(df, base.partition_by)
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        df.write.partitionBy(*partition_cols).parquet(
            f"{self.location}/{write_dir}", compression=COMPACT_CODEC
        )
        folders, max_change_times = (
            self._folder.glob(f"{write_dir}/*=*") if partition_cols else [write_dir]
        ), {}
        if self.change_time:
            by_partition = self._scan(base, folders).groupBy(
                _to_partition_value(base.partition_by)
            )
            max_change_times = dict(
                by_partition.agg(F.max(self.change_time).cast("string")).collect()
            )
        return {
            folder: max_change_times.get(_parse_partition_folder(folder))
            for folder in folders
        }

    def _scan(self, version: Version, paths: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not paths:
            return from_records(self.spark, [], schema)
        return (
            self.spark.read.schema(StructType([*schema]).add("_write", "string"))
            .option("basePath", f"{self.location}/_data")
            .parquet(*(f"{self.location}/{path}" for path in paths))
            .selectExpr(*(f"`{name}`" for name in schema.names))
        )


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column``, colocating each rare value in one task and splitting skewed values across tasks."""
    return df.hint("rebalance", column)


def is_colocated(df: DataFrame, column: str) -> Column:
    """Return a predicate matching partition values with enough rows per task, on average, to skip rebalancing.

    This eagerly scans the column once, so ``df`` should be read from storage.
    """
    counts = df.groupBy(
        _to_partition_value(column).alias("value"), F.spark_partition_id()
    ).count()
    colocated = (
        counts.groupBy("value")
        .agg(F.avg("count").alias("rows"))
        .where(F.col("rows") >= _SMALL_FILE_ROWS)
    )
    return _in_partitions(column, [row.value for row in colocated.collect()])


def _in_partitions(column: str | None, partitions: Collection[Partition]) -> Column:
    partition_value = _to_partition_value(column)
    non_null_values = [value for value in partitions if value is not None]
    return F.when(partition_value.isNull(), None in partitions).otherwise(
        partition_value.isin(non_null_values)
    )


def _to_partition_value(column: str | None) -> Column:
    value = F.col(column) if column else F.lit(None)
    return F.nullif(value.cast("string"), F.lit(""))


def _parse_partition_folder(folder: str) -> Partition:
    _, _, *subfolder = folder.split("/")
    value = unquote(subfolder[0].partition("=")[2]) if subfolder else _NULL_PARTITION
    return None if value == _NULL_PARTITION else value


def _version_file_name(number: int) -> str:
    return f"version-{number:010d}.json"
