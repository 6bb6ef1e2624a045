"""Publish valid sales and quarantine invalid ones with their failure reasons.

A quarantined sale is released once it is corrected or its parent row arrives. An accepted sale can also be
quarantined later, for example when its vehicle is repriced. Each load therefore revalidates all current sales.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.frames import TableProvider, from_records
from forecourt.functions.money import discount_measures
from forecourt.operators.joins import lookup_join
from forecourt.plans.records import RunRecord
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import (
    ACCEPTED_SALES,
    HELD_SALES,
    RELEASED_SALES,
    Warehouse,
)
from forecourt.quality import suites
from forecourt.quality.checks import Unit, with_failure_reasons
from forecourt.settings import Settings
from forecourt.sources.schemas import SALES, VEHICLES
from forecourt.storage.scratch import COMPACT_CODEC, staged

_QUARANTINE_SCHEMA = (
    "sale_id bigint, held_by string, first_reasons string, held_since date"
)


def load_with_quarantine(
    silver: TableProvider, warehouse: Warehouse, run: RunContext
) -> None:
    """Split the ``silver`` sales into accepted and quarantined tables, and record releases from quarantine.

    A quarantined sale has its current ``reasons``, the run that quarantined it (``held_by``), the reasons found by
    that run (``first_reasons``) and that run's start date (``held_since``). Releases are written first and
    quarantined sales last, so a failed load is safe to retry.
    """
    accepted, quarantine, released = map(
        warehouse.table, (ACCEPTED_SALES, HELD_SALES, RELEASED_SALES)
    )
    empty_df = from_records(warehouse.spark, [], _QUARANTINE_SCHEMA)
    quarantined_df = (
        quarantine.read().select(*empty_df.columns) if quarantine.exists() else empty_df
    )
    with RunRecord(warehouse, run), staged(
        _add_quarantine_reasons(silver, warehouse.settings, run), COMPACT_CODEC
    ) as sales:
        valid_df = sales.where(F.isnull("reasons")).drop("reasons")
        invalid_df = sales.where(F.isnotnull("reasons"))
        run_date = F.lit(run.started_at.date())
        defaults = {
            "held_by": F.lit(run.run_id),
            "first_reasons": F.col("reasons"),
            "held_since": run_date,
        }
        quarantine_columns = {
            name: F.nvl(name, value) for name, value in defaults.items()
        }
        released.upsert(
            run.stamp(
                valid_df.join(quarantined_df, SALES.key).withColumn(
                    "released_on", run_date
                )
            ),
            [SALES.key, "held_by"],
        )
        accepted.replace(valid_df)
        quarantine.replace(
            invalid_df.join(quarantined_df, SALES.key, "left").withColumns(
                quarantine_columns
            )
        )


def _add_quarantine_reasons(
    silver: TableProvider, settings: Settings, run: RunContext
) -> DataFrame:
    """Return the sales with failure ``reasons`` from their row-level checks and the discount range check."""
    suite = [
        *suites.silver_checks(run.today, settings),
        suites.discount_range(SALES.silver, settings),
    ]
    checks = [
        check
        for check in suite
        if check.table == SALES.silver and check.unit is Unit.ROW
    ]
    sales = silver[SALES.silver]
    with_list_price = lookup_join(
        sales, silver[VEHICLES.silver], VEHICLES.key, ["list_price"]
    )
    with_discounts = with_list_price.withColumns(
        discount_measures("list_price", "amount_paid")
    )
    return with_failure_reasons(with_discounts, checks, silver).select(
        *sales.columns, "reasons"
    )
