"""Deduplication and change detection for records with multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from forecourt.functions.times import MIN_TIMESTAMP, timestamp_ntz_lit
from forecourt.operators.joins import filter_by_key_range

# The number of consecutive ids per bucket. A bucket's counts are shuffled as a single row.
_NEIGHBOURS = 16


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, the filter is pushed down to the scan."""
    for key in keys:
        df = df.where(F.isnotnull(key))
    return df


def dedup_latest(
    df: DataFrame, keys: Sequence[str], modified: str = "modified_at"
) -> DataFrame:
    """Keep the most recently modified row for each key, and drop rows whose key is null.

    Ties are broken by the smallest values, column by column with nulls last, so the result never depends
    on input order. This is an aggregation, so each task shuffles one candidate per key,
    however many versions of it the task has read.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return (
        drop_null_keys(df, keys)
        .select(*keys, _version_sort_key(modified, value_cols).alias("_version"))
        .groupBy(*keys)
        .agg(F.min("_version").alias("_version"))
        .select(*(name if name in keys else f"_version.{name}" for name in df.columns))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur more than once. Only the key column is read and shuffled."""
    non_null_df = drop_null_keys(df, [key])
    key_type = df.select(key).schema[0].dataType
    if not isinstance(key_type, IntegralType):
        return (
            non_null_df.groupBy(key)
            .agg(F.count("*").alias("_rows"))
            .where("_rows > 1")
            .select(key)
        )
    bucket_offset = F.pmod(key, _NEIGHBOURS)
    return (
        non_null_df.groupBy((F.col(key) - bucket_offset).alias("first"))
        .agg(
            F.array(
                *(F.count_if(bucket_offset == offset) for offset in range(_NEIGHBOURS))
            ).alias("counts")
        )
        .select("first", F.posexplode("counts").alias("place", "rows"))
        .where("rows > 1")
        .select((F.col("first") + F.col("place")).cast(key_type).alias(key))
    )


def filter_new_or_updated(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    modified: str = "modified_at",
) -> DataFrame:
    """Return the incoming rows that are new, or that `dedup_latest` would prefer to the stored row.

    Both sides must have one row per key. Duplicates and older versions are dropped, so upserting the result
    is idempotent and independent of arrival order. The added struct column ``replaces`` holds
    the stored row, or null for a new key, which avoids a second lookup in the table.
    """
    sort_key = _version_sort_key(
        modified, [name for name in incoming_df.columns if name not in keys]
    )
    incoming_keys_df = incoming_df.select(*keys)
    matched_df = filter_by_key_range(stored_df, incoming_keys_df).join(
        incoming_keys_df, list(keys), "left_semi"
    )
    stored_versions_df = matched_df.select(
        *keys, sort_key.alias("_stored"), F.struct(*stored_df.columns).alias("replaces")
    )
    joined_df = incoming_df.join(stored_versions_df, list(keys), "left")
    return joined_df.where(F.isnull("_stored") | (sort_key < F.col("_stored"))).select(
        *incoming_df.columns, "replaces"
    )


def _version_sort_key(modified: str, value_cols: Sequence[str]) -> Column:
    """Build a struct that holds all ``value_cols`` and sorts lowest for the version to keep."""
    newest_first = timestamp_ntz_lit(MIN_TIMESTAMP) - F.col(modified)
    fields = [F.isnull(modified), newest_first, modified]
    for name in value_cols:
        if name != modified:
            fields += [F.isnull(name), name]
    return F.struct(*fields)
