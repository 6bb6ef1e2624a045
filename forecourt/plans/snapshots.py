"""SCD Type 2 history for entities that the rest of the warehouse stores only as current state."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.keys import surrogate_key
from forecourt.functions.times import timestamp_ntz_lit
from forecourt.operators.history import compute_scd2_changes
from forecourt.storage.table import Table


def snapshot_price_bands(history: Table, price_bands: DataFrame) -> None:
    """Merge new price band snapshots into the history. A change to either price bound creates a new version."""
    snapshots = price_bands.select(
        "segment",
        F.col("published_at").alias("valid_from"),
        "min_price",
        "max_price",
        "segment_order",
        "description",
    )
    latest_time = snapshots.agg(F.max("valid_from")).first()[0]
    merge_snapshots(
        history, snapshots, "segment", ["min_price", "max_price"], latest_time
    )


def snapshot_customers(
    history: Table, silver_customers: DataFrame, snapshot_time: datetime
) -> None:
    """Merge a customer snapshot into the history. A change of address or dealership creates a new version."""
    snapshot = silver_customers.select(
        "customer_id",
        timestamp_ntz_lit(snapshot_time).alias("valid_from"),
        "customer",
        "address",
        "dealership_id",
    )
    merge_snapshots(
        history, snapshot, "customer_id", ["address", "dealership_id"], snapshot_time
    )


def merge_snapshots(
    history: Table,
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    latest_time: datetime | None,
) -> None:
    """Merge snapshots into a history table in ``valid_from`` order. ``latest_time`` is the latest snapshot time.

    The table stores a high-water mark, so a snapshot is never applied twice or out of order.
    It must be partitioned by ``valid_to``, so that the versions closed by a snapshot go into their own
    partition, which later merges never read or rewrite.
    """
    if history.partition_by != "valid_to":
        raise ValueError("A history must be partitioned by valid_to")
    high_water_mark = history.version().notes.get("applied_through")
    if high_water_mark:
        applied_through = datetime.fromisoformat(high_water_mark)
        if latest_time is None or latest_time <= applied_through:
            return
        snapshots = snapshots.where(
            F.col("valid_from") > timestamp_ntz_lit(applied_through)
        )
    attributes = snapshots.drop(key, "valid_from").columns
    open_versions = history.read_partitions([None]) if history.exists() else None
    versions = compute_scd2_changes(
        open_versions, snapshots, key, tracked_columns
    ).select(
        key,
        "valid_from",
        "valid_to",
        *attributes,
        surrogate_key(key, "valid_from").alias("version_id")
    )
    history.replace_partitions(
        [None],
        versions,
        notes={"applied_through": latest_time and latest_time.isoformat()},
    )


def versions_as_of(history: DataFrame, as_of: datetime | date) -> DataFrame:
    """Return the version of each key that was valid at ``as_of``."""
    as_of_ts = timestamp_ntz_lit(as_of)
    return history.where(
        (F.col("valid_from") <= as_of_ts)
        & (F.isnull("valid_to") | (as_of_ts < F.col("valid_to")))
    )
