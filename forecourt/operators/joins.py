"""Equi-joins between a large table and a table with one row per key.

These joins use no broadcast hints. Spark broadcasts a side when its measured size allows it, and
otherwise shuffles both and splits any skewed key of the large side across tasks. If the join key is
unique on both sides there is no skew to handle, and a plain ``join`` is the better choice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Keys,
    columns: Sequence[str] | None = None,
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Left join ``columns`` (by default all) from the lookup table; unmatched rows get nulls.

    Set ``match_nulls`` for a null-safe join, for example when joining totals back to their groups.
    """
    keys = _as_list(on)
    if columns is None:
        columns = [name for name in lookup.columns if name not in keys]
    return _join(rows, lookup, keys, "left", columns, match_nulls)


def flatten_hierarchy(
    leaf_df: DataFrame, *levels: tuple[DataFrame, str, Sequence[str]]
) -> DataFrame:
    """Apply a chain of ``(table, key, columns)`` lookups, each of which may supply the next join key.

    A row with no match at one level is kept, with nulls for that level and every level above it.
    """
    for lookup_df, key, columns in levels:
        leaf_df = lookup_join(leaf_df, lookup_df, key, columns)
    return leaf_df


def map_with_fallback(
    rows: DataFrame, mapping_df: DataFrame, on: Keys, defaults: Mapping[str, Column]
) -> DataFrame:
    """Look up the columns named in ``defaults``, using the default where the mapped value is missing or null."""
    mapped_df = lookup_join(rows, mapping_df, on, list(defaults))
    return mapped_df.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def orphans(children: DataFrame, parents: DataFrame, on: Keys) -> DataFrame:
    """Return the child rows whose join key is null or matches no parent."""
    return _join(children, parents, _as_list(on), "left_anti")


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns. Either side may contain duplicate keys."""
    return _join(
        filter_by_key_range(rows, keys_df),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )


def filter_by_key_range(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows between the minimum and maximum of the first column of ``keys_df``.

    The bounds are collected eagerly, so that the scan can skip the files and pages outside them. Ids increase
    over time, so a recent batch skips most historical data.
    """
    leading_key = keys_df.columns[0]
    min_key, max_key = keys_df.agg(
        F.min(leading_key).cast("string"), F.max(leading_key).cast("string")
    ).first()
    key_type = keys_df.schema[leading_key].dataType
    return rows.where(
        F.col(leading_key).between(
            F.lit(min_key).cast(key_type), F.lit(max_key).cast(key_type)
        )
    )


def full_outer_join(many: DataFrame, one: DataFrame, on: Keys) -> DataFrame:
    """Join by key, keeping unmatched rows from both sides; null keys never match.

    ``many`` may contain any number of rows per key. Spark cannot split a skewed key in a full outer join,
    so this is a union of a left join and an anti join, both of which support skew handling.
    """
    unmatched_df = orphans(one, many.select(*_as_list(on)).distinct(), on)
    return lookup_join(many, one, on).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def has_only_broadcast_joins(rows: DataFrame) -> bool:
    """Return whether all joins in the physical plan are broadcast joins, which keep each row in its partition."""
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    return "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    columns: Sequence[str] = (),
    match_nulls: bool = False,
) -> DataFrame:
    right_keys = {f"_right_{key}": _opaque_join_key(key) for key in keys}
    right = right.select(
        *(key_expr.alias(alias) for alias, key_expr in right_keys.items()), *columns
    )
    key_pairs = [
        (_opaque_join_key(key), F.col(alias))
        for key, alias in zip(keys, right_keys, strict=True)
    ]
    conditions = [
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right, conditions, how).drop(*right_keys)


def _opaque_join_key(key: str) -> Column:
    """Wrap the join key in an identity expression that the planner does not recognise as the key.

    Adaptive query execution splits a skewed key only in a join that has its own shuffles. It skips the
    optimisation when the join shares its partitioning with an adjacent aggregation on the same key.
    Joining on a computed key prevents that sharing.
    """
    return F.greatest(key, key)


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
