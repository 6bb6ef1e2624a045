"""Range joins that match values to the bands containing them.

A plain range condition makes Spark compare every row with every band. Instead, values are assigned to
bins (cells) that double in width, each band is exploded into the bins it overlaps, and rows are matched
to candidate bands with an equi-join on the bin.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join

Condition = Callable[[Column], Column]

# The maximum absolute bin index. Values whose magnitude exceeds 2 to this power are clamped to the outermost bins.
_LAST_CELL = 64


def add_matching_bands(
    df: DataFrame,
    bands_df: DataFrame,
    value_col: str,
    min_col: str,
    max_col: str,
    *,
    into: str,
    applies: Condition | None = None,
) -> DataFrame:
    """Add an array column ``into`` of bands with ``min_col <= value_col <= max_col``. A null maximum is unbounded.

    Each band is a struct of the ``bands_df`` columns, and the array is sorted by those columns in order.
    The array is null or empty if no band matches. ``applies`` is an additional predicate on the band and
    may also reference columns of ``df``.
    """
    first_bin = _cell(min_col)
    last_bin = F.greatest(first_bin, F.coalesce(_cell(max_col), F.lit(_LAST_CELL)))
    binned_bands_df = (
        bands_df.select(
            F.explode(F.sequence(first_bin, last_bin)).alias("_cell"),
            F.struct("*").alias("_band"),
        )
        .groupBy("_cell")
        .agg(F.sort_array(F.collect_list("_band")).alias(into))
    )

    def is_match(band: Column) -> Column:
        in_range = (band[min_col] <= F.col(value_col)) & (
            band[max_col].isNull() | (F.col(value_col) <= band[max_col])
        )
        return applies(band) & in_range if applies else in_range

    candidates_df = lookup_join(
        df.withColumn("_cell", _cell(value_col)), binned_bands_df, "_cell"
    )
    return candidates_df.withColumn(into, F.filter(into, is_match)).drop("_cell")


def band_join(
    df: DataFrame,
    bands_df: DataFrame,
    value_col: str,
    min_col: str,
    max_col: str,
    *,
    priority: str,
    columns: Sequence[str],
    applies: Condition | None = None,
) -> DataFrame:
    """Add ``columns`` from the band that contains ``value_col``, or nulls if there is none.

    If several bands match, the one with the lowest ``priority`` value is used, so rows are never duplicated.
    See `add_matching_bands` for the other arguments.
    """
    leading_cols = list(dict.fromkeys([priority, *columns]))
    reordered_df = bands_df.select(
        *leading_cols, *(name for name in bands_df.columns if name not in leading_cols)
    )
    return (
        add_matching_bands(
            df,
            reordered_df,
            value_col,
            min_col,
            max_col,
            into="_bands",
            applies=applies,
        )
        .withColumn("_band", F.get("_bands", 0))
        .select(*df.columns, *(F.col("_band")[name].alias(name) for name in columns))
    )


def _cell(col_name: str) -> Column:
    value = F.col(col_name).cast("double")
    return (
        F.signum(value) * F.least(F.floor(F.log2(F.abs(value) + 1)), F.lit(_LAST_CELL))
    ).cast("int")
