"""Ranking and top-k selection within groups of any size. Null is treated as the highest value throughout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.operators.ranges import sample_range_boundaries, count_boundaries_below
from forecourt.session import get_shuffle_partitions
from forecourt.storage.scratch import materialize

ROWS_PER_TASK = 500_000


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_col: str,
    into: str,
    *,
    descending: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each row's exact rank within its group, starting at 1. Ties share a rank and leave a gap.

    A plain window would put a whole group into one task. Instead, the measure is split into ranges of at most
    about ``rows_per_task`` rows, with at least one range per shuffle partition. Each range is ranked
    independently, then offset by the number of the group's rows in the preceding ranges.

    Adjacent ranges share a partition, so the result can be written by group without another shuffle.
    ``df`` is read several times and should come from storage.
    """
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_last
    ranged_df = _add_range_id(
        df,
        measure_col,
        min(df.count() // get_shuffle_partitions(df.sparkSession) + 1, rows_per_task),
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(sort_order("_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Materialize the offsets so that Spark knows how small they are before it shuffles the large side of the join.
    offsets_df = materialize(
        ranged_df.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_rows"))
        .select(
            *group_cols,
            "_range",
            F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    # All rows in an odd-numbered range tie, so they can be salted across tasks.
    salt = F.when(F.col("_range") % 2 == 1, F.xxhash64(*df.columns))
    partition_cols = [*group_cols, "_range", "_salt"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(sort_order(measure_col))
    ranked_df = (
        ranged_df.withColumn("_salt", salt)
        .repartitionByRange(*partition_cols)
        .withColumn("_rank", F.rank().over(rank_window))
    )
    joined_df = lookup_join(
        ranked_df, offsets_df, [*group_cols, "_range"], match_nulls=True
    )
    return joined_df.select(
        *df.columns, (F.col("_offset") + F.col("_rank")).alias(into)
    )


def top_k_with_ties(
    df: DataFrame, group_cols: Sequence[str], measure_col: str, k: int, into: str
) -> DataFrame:
    """Keep the rows whose descending rank in their group is at most ``k``, and add that rank.

    Each task shuffles only its top ``k`` values per group. The overall top values are then joined
    back, which includes any number of ties without sorting the whole group.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc_nulls_first(measure_col)
    )
    top_values_df = (
        df.select(
            *group_cols, measure_col, F.row_number().over(rank_window).alias("_place")
        )
        .where(F.col("_place") <= k)
        .groupBy(*group_cols, measure_col)
        .agg(F.min("_place").cast("long").alias(into))
    )
    return lookup_join(
        df, top_values_df, [*group_cols, measure_col], match_nulls=True
    ).where(F.isnotnull(into))


def top_label(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    measure_col: str,
    into: str,
) -> DataFrame:
    """Return the label with the highest total of ``measure_col`` in each group.

    Ties are broken by the smallest label. Null is a valid label and sorts last in a tie.
    """
    totals_df = df.groupBy(*group_cols, label_col).agg(
        F.sum(measure_col).alias("_total")
    )
    sort_key = F.struct(
        F.isnotnull("_total"), -F.col("_total"), F.isnull(label_col), F.col(label_col)
    )
    return totals_df.groupBy(*group_cols).agg(F.min_by(label_col, sort_key).alias(into))


def _add_range_id(df: DataFrame, measure_col: str, rows_per_range: int) -> DataFrame:
    """Add ``_range``, an id that increases with the measure at each boundary from `sample_range_boundaries`.

    Values between two boundaries get an even id. Boundary values and nulls get an odd id.
    """
    boundaries, num_boundaries = sample_range_boundaries(
        df, measure_col, rows_per_range
    )
    is_boundary = (
        F.get(boundaries, F.col("_below")).eqNullSafe(F.col(measure_col)).cast("int")
    )
    range_id = F.when(F.isnull(measure_col), 2 * num_boundaries + 1).otherwise(
        2 * F.col("_below") + is_boundary
    )
    indexed_df = df.withColumn(
        "_below", count_boundaries_below(F.col(measure_col), boundaries, num_boundaries)
    )
    return indexed_df.withColumn("_range", range_id).drop("_below")
