"""As-of join: match each event to the version of its key that was effective at the event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import rank_within_groups
from forecourt.operators.versions import drop_null_keys
from forecourt.storage.scratch import materialize

VERSIONS_PER_BLOCK = 128


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    version_time_col: str,
    columns: Sequence[str],
    *,
    block_size: int = VERSIONS_PER_BLOCK,
) -> DataFrame:
    """Add ``columns`` from the latest version at or before each event, or nulls if there is none.

    ``versions_df`` must have one row per key and timestamp. Each key's versions are collected into a small array,
    so events need only a single equi-join, with no row fan-out or sort by time.

    Arrays are capped at ``block_size``. Longer histories are split into blocks, and each event is first matched
    to its block by a recursive as-of join on the block start times. The cost per event is therefore
    logarithmic in the number of versions of its key.
    """
    if block_size < 2:
        raise ValueError("block_size must be at least 2")
    keys = list(keys)
    versions_df = materialize(
        drop_null_keys(versions_df, [*keys, version_time_col]).select(
            *keys, version_time_col, *columns
        )
    )
    probe_df = events_df
    if _max_versions_per_key(versions_df, keys) > block_size:
        block_col = f"_block_of_{columns[0]}"
        ranked_df = rank_within_groups(
            versions_df, keys, version_time_col, "_position", descending=False
        )
        versions_df = materialize(
            ranked_df.withColumn(block_col, F.ceil(F.col("_position") / block_size))
        )
        block_starts_df = versions_df.groupBy(*keys, block_col).agg(
            F.min(version_time_col).alias(version_time_col)
        )
        probe_df = as_of_join(
            events_df,
            block_starts_df,
            keys,
            event_time_col,
            version_time_col,
            [block_col],
            block_size=block_size,
        )
        keys.append(block_col)

    history_df = versions_df.groupBy(*keys).agg(
        F.collect_list(F.struct(version_time_col, *columns)).alias("_history")
    )
    effective_version = F.array_max(
        F.filter(
            "_history",
            lambda version: version[version_time_col] <= F.col(event_time_col),
        )
    )
    return (
        lookup_join(probe_df, history_df, keys)
        .withColumn("_version", effective_version)
        .select(
            *events_df.columns,
            *(F.col("_version")[name].alias(name) for name in columns),
        )
    )


def _max_versions_per_key(versions_df: DataFrame, keys: Sequence[str]) -> int:
    return versions_df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
