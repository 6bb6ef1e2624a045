"""Streaming detection of orphan sales, which have no matching customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import month_key
from forecourt.operators.joins import orphans, semi_join_keys
from forecourt.storage.scratch import staged
from forecourt.storage.table import Table
from forecourt.streaming.arrivals import StreamJob
from forecourt.streaming.sales import merge_sales


def sales_without_customer(
    sales_stream: DataFrame,
    customer_stream: DataFrame,
    sales: Table,
    customer_ids: Table,
    target: Table,
) -> StreamJob:
    """Build a job that maintains ``target`` as the current sales whose customer is missing or has not arrived yet.

    A stream-stream join can neither wait indefinitely for a customer nor retract a result. Instead,
    both streams are unioned into one job that persists its state in ``sales`` and ``customer_ids``.
    """
    combined_stream = sales_stream.withColumn("_is_sale", F.lit(True)).unionByName(
        customer_stream.select(
            "customer_id", "arrived_at", F.lit(False).alias("_is_sale")
        ),
        allowMissingColumns=True,
    )

    def process_batch(batch: DataFrame) -> None:
        versions = batch.where("_is_sale")
        customers = batch.where("NOT _is_sale AND customer_id IS NOT NULL")
        merge_sales(versions, sales)
        first_month = month_key(F.min("arrived_at")).alias("arrived_in")
        with staged(customers.groupBy("customer_id").agg(first_month)) as incoming:
            _record_customer_ids(incoming, customer_ids)
            _update_orphan_sales(
                versions.select("sale_id"),
                incoming.select("customer_id"),
                sales,
                customer_ids,
                target,
            )

    return StreamJob(combined_stream, process_batch)


def _record_customer_ids(incoming: DataFrame, customer_ids: Table) -> None:
    """Insert new customer ids. They are partitioned by arrival month, so a batch does not rewrite earlier months."""
    if not customer_ids.exists():
        customer_ids.replace(incoming)
        return
    known_ids = semi_join_keys(customer_ids.read(), incoming.select("customer_id"))
    months = customer_ids.partitions_of(incoming)
    merged_ids = customer_ids.read_partitions(months).unionByName(
        incoming.join(known_ids, "customer_id", "left_anti")
    )
    customer_ids.replace_partitions(months, merged_ids)


def _update_orphan_sales(
    sale_ids: DataFrame,
    incoming: DataFrame,
    sales: Table,
    customer_ids: Table,
    target: Table,
) -> None:
    """Re-evaluate the batch's sales and remove orphans whose customer id is in ``incoming``.

    Both steps use the stored state rather than the changes made by the batch, so replays are idempotent.
    """
    delete_keys = sale_ids
    if target.exists():
        delete_keys = delete_keys.union(
            semi_join_keys(target.read(), incoming).select("sale_id")
        )
    with staged(
        semi_join_keys(
            sales.read().select("sale_id", "customer_id", "sold_at"), sale_ids
        )
    ) as current_sales:
        known_ids = semi_join_keys(
            customer_ids.read(), current_sales.select("customer_id")
        )
        target.upsert(
            orphans(current_sales, known_ids, "customer_id"),
            ["sale_id"],
            delete=delete_keys,
        )
