"""Incremental aggregation of monthly revenue per dealership from a stream of sales and corrections."""

from pyspark.sql import DataFrame

from forecourt.models.marts import sales_volume
from forecourt.storage.table import Table
from forecourt.streaming.arrivals import StreamJob
from forecourt.streaming.sales import merge_sales


def dealership_revenue(stream: DataFrame, sales: Table, totals: Table) -> StreamJob:
    """Build a job that maintains the count and revenue of ``sales`` in ``totals``. Both are partitioned by month."""

    def process_batch(batch: DataFrame) -> None:
        merge_sales(batch, sales)
        refresh_totals(sales, totals)

    return StreamJob(stream, process_batch)


def refresh_totals(sales: Table, totals: Table) -> None:
    """Recompute the totals for the month partitions that changed since the last refresh.

    The totals table records the last sales version it processed, so no month is missed even if the
    job stops between the two table writes.
    """
    processed_version = totals.version().notes.get("sales_version", 0)
    current_version = sales.version().number
    if processed_version < current_version:
        months = sales.rewritten_since(processed_version)
        updated_totals = (
            sales.read_partitions(months)
            .groupBy("month", "dealership_id")
            .agg(*sales_volume())
        )
        totals.replace_partitions(
            months, updated_totals, notes={"sales_version": current_version}
        )
