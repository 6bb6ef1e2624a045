"""Sales backfill as a series of incremental loads, one per arrival quarter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.frames import TableProvider, from_records
from forecourt.functions.money import TOTAL_TYPE, money_sum
from forecourt.functions.times import timestamp_ntz_lit
from forecourt.models.catalog import MODELS
from forecourt.operators.incremental import load_limit, modified_since
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.schemas import SALES
from forecourt.storage.table import Table

# The journal is stored in the table's ``notes`` metadata, where dates and amounts must be strings.
_JOURNAL_SCHEMA = (
    "quarter_start string, load_limit string, rows_taken bigint, sales_taken bigint, rows_before bigint, "
    "stored_rows bigint, stored_revenue string"
)


def backfill_sales(
    source: TableProvider, warehouse: Warehouse, run: RunContext
) -> DataFrame:
    """Load silver sales quarter by quarter, oldest first, and return the journal of all loads so far.

    Each load commits a journal entry together with its rows, recording the quarter's latest arrival time and
    row count. The next call skips the quarters with no new arrivals and reloads the others.
    """
    raw_df = source[SALES.source]
    table = warehouse.table(SALES.silver)
    checkpoints = {
        (entry["quarter_start"], entry["last_arrival"], entry["arrivals"])
        for entry in _read_journal(table)
    }
    arrival_quarter = F.trunc(F.col("arrived_at").cast("date"), "quarter")
    by_quarter = raw_df.groupBy(arrival_quarter, F.add_months(arrival_quarter, 3))
    quarters_df = by_quarter.agg(
        F.max("arrived_at").cast("string"), F.count("*")
    ).dropna()

    stored_count = _finalize_journal_entry(table)
    for start, end, last_arrival, arrival_count in sorted(quarters_df.collect()):
        if (str(start), last_arrival, arrival_count) not in checkpoints:
            cutoff = load_limit(table.high_water_mark(), warehouse.settings.lookback)
            checkpoint = {
                "quarter_start": str(start),
                "last_arrival": last_arrival,
                "arrivals": arrival_count,
            }
            batch_df = modified_since(
                raw_df.where(F.col("arrived_at") < timestamp_ntz_lit(end)), cutoff
            )
            _load_batch(
                batch_df,
                warehouse,
                run,
                {**checkpoint, "load_limit": str(cutoff), "rows_before": stored_count},
            )
            stored_count = _finalize_journal_entry(table)
    return _build_journal_report(table)


def _load_batch(
    batch_df: DataFrame, warehouse: Warehouse, run: RunContext, entry: dict
) -> None:
    table = warehouse.table(SALES.silver)
    sales_df = MODELS[SALES.silver].build({SALES.source: batch_df}, warehouse.settings)
    counts_df = batch_df.agg(
        F.count(SALES.key).alias("rows_taken"),
        F.count_distinct(SALES.key).alias("sales_taken"),
    )
    journal = [*_read_journal(table), {**entry, **counts_df.first().asDict()}]
    table.upsert(run.stamp(sales_df), [SALES.key], notes={"backfill": journal})


def _finalize_journal_entry(table: Table) -> int:
    """Add the table's row count and revenue to the latest journal entry if missing, and return the row count."""
    if not table.exists():
        return 0
    row_count, revenue = (
        table.read().agg(F.count("*"), money_sum("amount_paid").cast("string")).first()
    )
    journal = _read_journal(table)
    if journal and "stored_rows" not in journal[-1]:
        journal[-1].update(stored_rows=row_count, stored_revenue=revenue)
        table.annotate({"backfill": journal})
    return row_count


def _read_journal(table: Table) -> list[dict]:
    return table.version().notes.get("backfill", [])


def _build_journal_report(table: Table) -> DataFrame:
    inserted_count = F.col("stored_rows") - F.col("rows_before")
    return from_records(table.spark, _read_journal(table), _JOURNAL_SCHEMA).select(
        F.col("quarter_start").cast("date"),
        F.col("load_limit").cast("timestamp_ntz"),
        "rows_taken",
        inserted_count.alias("inserted"),
        (F.col("sales_taken") - inserted_count).alias("replaced"),
        "stored_rows",
        F.col("stored_revenue").cast(TOTAL_TYPE),
    )
