"""Comparisons within and between periods, over rows that are already aggregated by period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import money_ratio, percentage_change
from forecourt.operators.joins import lookup_join


def previous_period_value(
    value_col: str, period_col: str, entity_cols: Sequence[str] = ()
) -> Column:
    """Return the entity's value in the most recent earlier period that has a row; the null period sorts last.

    With one row per entity and period, the size of a window partition is bounded by the number of periods.
    The same bound applies to the unpartitioned window used when ``entity_cols`` is empty.
    """
    return F.lag(value_col).over(
        Window.partitionBy(*entity_cols).orderBy(F.asc_nulls_last(period_col))
    )


def growth(amount_col: str, period_col: str, entity_cols: Sequence[str] = ()) -> Column:
    """Return the change in an amount relative to its `previous_period_value`, as a fraction."""
    return percentage_change(
        amount_col, previous_period_value(amount_col, period_col, entity_cols)
    )


def share_of_total(
    df: DataFrame,
    period_col: str,
    amount_col: str,
    output_col: str,
    *,
    totals_from: DataFrame | None = None
) -> DataFrame:
    """Add each row's share of its period's total; null if that total is zero.

    The totals are aggregated and joined back, so a period never has to fit into one task.
    This reads ``df`` twice, unless ``totals_from`` provides a cheaper source of the same amounts.
    """
    amounts_df = df if totals_from is None else totals_from
    totals_df = amounts_df.groupBy(period_col).agg(
        F.sum(amount_col).alias("_period_total")
    )
    joined_df = lookup_join(df, totals_df, period_col, match_nulls=True)
    return joined_df.withColumn(
        output_col, money_ratio(amount_col, "_period_total")
    ).drop("_period_total")


def filter_latest_period(df: DataFrame, period_col: str) -> DataFrame:
    """Return the rows in the latest non-null period."""
    return df.where(is_latest_period(df, period_col))


def is_latest_period(df: DataFrame, period_col: str) -> Column:
    """Return a predicate that matches rows in the latest non-null period of ``df``."""
    return F.col(period_col) == df.agg(F.max(period_col)).scalar()
