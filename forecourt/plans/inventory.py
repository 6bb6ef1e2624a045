"""Row counts, revenue totals and data profiles for warehouse tables."""

from collections.abc import Collection, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import TableNotFoundError, from_records, union_all
from forecourt.functions.money import TOTAL_TYPE, money_sum
from forecourt.models.catalog import MARTS
from forecourt.plans.warehouse import LAYER_BY_TABLE, Warehouse
from forecourt.quality.evaluation import CheckResult

# The column that holds the network's revenue in each table. All of them must sum to the same total.
REVENUE_COLUMNS = {
    "silver_sales": "amount_paid",
    "fact_sales": "amount_paid",
    **{mart.name: "revenue" for mart in MARTS},
}


def build_inventory(
    warehouse: Warehouse, check_results: Iterable[CheckResult] = ()
) -> DataFrame:
    """Return the row count of each published table and view, with its revenue as ``amount`` where applicable.

    Audit row counts available in ``check_results`` are reused instead of recomputed.
    """

    def summarize_table(name: str) -> DataFrame:
        amount = (
            money_sum(REVENUE_COLUMNS[name])
            if name in REVENUE_COLUMNS
            else F.lit(None).cast(TOTAL_TYPE)
        )
        return warehouse[name].agg(
            *_table_label_columns(name),
            F.count("*").alias("row_count"),
            amount.alias("amount"),
        )

    published_tables = [
        name
        for name, layer in LAYER_BY_TABLE.items()
        if layer != "records" and name in warehouse
    ]
    if not published_tables:
        raise TableNotFoundError(f"any table in {warehouse.location}")
    audit_counts = {
        name: count
        for name, count in audit_row_counts(check_results).items()
        if name in published_tables
    }
    audit_records = [
        {"layer": "audit", "table_name": name, "row_count": count}
        for name, count in audit_counts.items()
    ]
    schema = f"layer string, table_name string, row_count bigint, amount {TOTAL_TYPE}"
    summary_dfs = [
        summarize_table(name) for name in published_tables if name not in audit_counts
    ]
    return union_all(
        [*summary_dfs, from_records(warehouse.spark, audit_records, schema)]
    )


def audit_row_counts(results: Iterable[CheckResult]) -> dict[str, int]:
    """Return the row count of each evaluated audit, which equals its check's failure count."""
    return {
        result.table_name: result.failures
        for result in results
        if result.rule == "empty" and result.failures is not None
    }


def count_rows(warehouse: Warehouse, table_names: Collection[str]) -> int:
    """Return the total row count across the named tables."""
    return (
        union_all(warehouse[name].select() for name in table_names).count()
        if table_names
        else 0
    )


def profile_tables(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return each table's row count, column names and null count, for comparing a copy with its source."""

    def profile_table(name: str) -> DataFrame:
        df = warehouse[name]
        return df.agg(
            *_table_label_columns(name),
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
            reduce(
                add, (F.count_if(F.isnull(f"`{column}`")) for column in df.columns)
            ).alias("null_cells"),
        )

    return union_all(map(profile_table, table_names))


def _table_label_columns(name: str) -> list[Column]:
    return [F.lit(LAYER_BY_TABLE[name]).alias("layer"), F.lit(name).alias("table_name")]
