"""Reconciliation of the warehouse against control copies of the same facts.

The comparisons that audits publish as views are written as SQL over relations: table names or parenthesised
subqueries. The functions without the ``_sql`` suffix run the same statements over DataFrames.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame

from forecourt.frames import run_sql
from forecourt.functions.money import TOTAL_TYPE
from forecourt.storage.views import sql_string_literal

MissingKeyPolicy = Literal["ignore", "flag", "zero"]


def compare_totals_sql(
    warehouse: str,
    controls: Mapping[str, str],
    amount_col: str | None,
    by: Sequence[str] = (),
) -> str:
    """Build SQL for the row count and ``amount_col`` total of the warehouse and each control, named in ``compared``.

    All sides are unioned and aggregated together, grouped by ``by``. As a result, the warehouse is read once for any
    number of controls, no join is needed, nulls are grouped like any other value, and an empty side has a count of 0.
    """
    keys_sql = "".join(f"{key}, " for key in by)
    amount_sql = amount_col or f"CAST(NULL AS {TOTAL_TYPE})"
    union_sql = " UNION ALL ".join(
        f"SELECT {keys_sql}{side} AS side, {amount_sql} AS amount FROM {relation}"
        for side, relation in enumerate([warehouse, *controls.values()])
    )

    def total_sql(side: int) -> str:
        return f"CAST(sum(amount) FILTER (WHERE side = {side}) AS {TOTAL_TYPE})"

    stack_args = ", ".join(
        f"{sql_string_literal(name)}, count_if(side = 0), count_if(side = {side}), {total_sql(0)}, {total_sql(side)}"
        for side, name in enumerate(["", *controls])
    )
    columns = "compared, warehouse_count, control_count, warehouse_total, control_total"
    group_by_sql = f"GROUP BY {', '.join(by)}" if by else ""
    return f"""
    SELECT * FROM (SELECT {keys_sql}stack({len(controls) + 1}, {stack_args}) AS ({columns}) FROM ({union_sql}) {group_by_sql})
    WHERE compared <> ''"""


def reconcile_totals_sql(
    warehouse: str,
    controls: Mapping[str, str],
    amount_col: str | None,
    tolerance: Decimal,
    by: Sequence[str] = (),
) -> str:
    """Build SQL for the `compare_totals_sql` rows whose counts differ, or whose totals differ beyond the tolerance."""
    return f"""
    SELECT * FROM (
        SELECT *, abs(warehouse_count - control_count) AS count_difference,
            abs(warehouse_total - control_total) AS total_difference
        FROM ({compare_totals_sql(warehouse, controls, amount_col, by)})
    ) WHERE count_difference > 0 OR total_difference > {tolerance}BD"""


def reconcile_by_key_sql(
    actual: str,
    reported: str,
    key: str,
    amount_cols: tuple[str, str],
    tolerance: Decimal,
    missing: MissingKeyPolicy,
) -> str:
    """Build SQL for the keys whose amounts differ beyond the tolerance, with both amounts and their ``difference``.

    ``actual`` must have one row per key. ``missing`` sets how to handle a key that exists on only one side:

    * ``ignore``: the key is not returned.
    * ``flag``: the key is returned if it is missing from ``reported``, but not if it is missing from ``actual``.
    * ``zero``: missing and null amounts are treated as zero. ``reported`` may contain duplicate keys.
    """
    actual_col, reported_col = amount_cols
    if missing == "zero":
        # Structure the full outer join like `joins.full_outer_join`, so that Spark can split a skewed key.
        join_condition = f"greatest(a.{key}, a.{key}) = greatest(r.{key}, r.{key})"
        difference = f"abs(coalesce({actual_col}, 0BD) - coalesce({reported_col}, 0BD))"
        return f"""
        SELECT *, {difference} AS difference FROM (
            SELECT r.{key}, {actual_col}, {reported_col} FROM {reported} r LEFT JOIN {actual} a ON {join_condition}
            UNION ALL
            SELECT {key}, {actual_col}, NULL FROM {actual} a ANTI JOIN (SELECT DISTINCT {key} FROM {reported}) r ON {join_condition}
        ) WHERE {difference} > {tolerance}BD"""
    missing_condition = f"r.{key} IS NULL" if missing == "flag" else "false"
    return f"""
    SELECT a.{key}, {actual_col}, {reported_col}, abs({actual_col} - {reported_col}) AS difference
    FROM {actual} a LEFT JOIN {reported} r ON a.{key} = r.{key}
    WHERE abs({actual_col} - {reported_col}) > {tolerance}BD OR {missing_condition}"""


def compare_totals(
    warehouse_df: DataFrame, control_df: DataFrame, amount_col: str, by: Sequence[str]
) -> DataFrame:
    """Run `compare_totals_sql` for a single control."""
    statement = compare_totals_sql(
        "{warehouse}", {"control": "{control}"}, amount_col, by
    )
    return run_sql(statement, {"warehouse": warehouse_df, "control": control_df}).drop(
        "compared"
    )


def reconcile_totals(
    warehouse_df: DataFrame,
    controls: Mapping[str, DataFrame],
    amount_col: str | None,
    tolerance: Decimal,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `reconcile_totals_sql` for the named controls. If ``amount_col`` is None, compare only row counts."""
    relations = {name: f"{{control_{index}}}" for index, name in enumerate(controls)}
    control_dfs = {f"control_{index}": df for index, df in enumerate(controls.values())}
    return run_sql(
        reconcile_totals_sql("{warehouse}", relations, amount_col, tolerance, by),
        {"warehouse": warehouse_df, **control_dfs},
    )


def reconcile_by_key(
    actual_df: DataFrame,
    reported_df: DataFrame,
    key: str,
    tolerance: Decimal,
    *,
    missing: MissingKeyPolicy,
) -> DataFrame:
    """Run `reconcile_by_key_sql` on two DataFrames that each have the key and one amount column."""
    (actual_col,), (reported_col,) = (
        actual_df.drop(key).columns,
        reported_df.drop(key).columns,
    )
    statement = reconcile_by_key_sql(
        "{actual}", "{reported}", key, (actual_col, reported_col), tolerance, missing
    )
    return run_sql(statement, {"actual": actual_df, "reported": reported_df})
