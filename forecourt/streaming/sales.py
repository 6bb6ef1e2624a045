"""Streaming upserts of raw sale versions into the silver sales and sales fact tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.frames import TableProvider
from forecourt.models import fact, silver
from forecourt.models.catalog import FACT
from forecourt.operators.versions import filter_new_or_updated
from forecourt.plans.run import RunContext
from forecourt.sources.schemas import SALES
from forecourt.storage.scratch import COMPACT_CODEC, staged
from forecourt.storage.table import Table
from forecourt.streaming.arrivals import StreamJob

# Timestamp ties between versions are broken on raw values, and the tied version may arrive in a later batch.
# Cleaning only changes the amount, so streaming tables also store the raw amount.
RAW_AMOUNT = "_raw_amount_paid"


def upsert_sales(stream: DataFrame, target: Table, run_id: str) -> StreamJob:
    """Build a job that maintains ``target`` as the silver sales table for all rows received so far."""

    def to_silver(sales: DataFrame) -> DataFrame:
        return RunContext(run_id).stamp(sales.select(*silver.SALES_COLUMNS, RAW_AMOUNT))

    return StreamJob(stream, lambda batch: merge_sales(batch, target, to_silver))


def upsert_fact(
    stream: DataFrame, dimensions: TableProvider, target: Table, run_id: str
) -> StreamJob:
    """Build a job that maintains the sales fact in ``target``, enriching each batch with the current ``dimensions``."""

    def to_fact(sales: DataFrame) -> DataFrame:
        enriched = fact.enrich_sales(
            sales, *(dimensions[name] for name in FACT.inputs[1:])
        )
        return RunContext(run_id).stamp(enriched.select(*fact.COLUMNS, RAW_AMOUNT))

    return StreamJob(stream, lambda batch: merge_sales(batch, target, to_fact))


def merge_sales(
    batch: DataFrame,
    target: Table,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Clean and upsert the raw versions in a batch that are new or supersede those in ``target``.

    The table is the only state, so memory use does not grow with history. A single lookup finds both the rows to
    upsert and the month partitions of the rows they replace; only the old and new partitions are rewritten.
    ``transform`` maps the cleaned sales to the target schema and must preserve all their columns.
    """

    def clean(versions: DataFrame) -> DataFrame:
        return silver.clean_sales(
            versions.drop("replaces").withColumn(RAW_AMOUNT, F.col("amount_paid"))
        )

    latest = silver.get_latest_versions(batch, SALES)
    transform = transform or (lambda sales: sales)
    if not target.exists():
        target.replace(transform(clean(latest)))
        return
    existing = (
        target.read()
        .withColumn("amount_paid", F.col(RAW_AMOUNT))
        .select(*latest.columns, "month")
    )
    with (
        staged(latest, COMPACT_CODEC) as incoming,
        staged(
            filter_new_or_updated(incoming, existing, [SALES.key]), COMPACT_CODEC
        ) as upserts,
        # Stage the keys separately so Spark knows their size and can avoid shuffling the retained rows.
        staged(
            upserts.where(F.isnotnull("replaces")).select(
                f"replaces.{SALES.key}", "replaces.month"
            )
        ) as replaced,
    ):
        if months := target.partitions_of(clean(upserts), replaced):
            target.merge(months, replaced.select(SALES.key), transform(clean(upserts)))
