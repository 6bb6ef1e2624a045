"""Ageing report for quarantined sales, used by source system owners to prioritize fixes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.models.marts import sales_volume

AGE_BUCKETS = (7, 30, 90)


def quarantine_ageing(
    held: DataFrame,
    released: DataFrame,
    as_of_date: date,
    age_buckets: Sequence[int] = AGE_BUCKETS,
) -> DataFrame:
    """Aggregate sales and revenue by quarantine reason, status and age bucket as of ``as_of_date``.

    ``min_days`` is the bucket's lower bound: the largest of ``age_buckets`` that the age has reached, or 0. Held
    sales count under each of their current reasons and released sales under each of their original reasons, so
    totals are not additive across reasons.
    """

    def explode_reasons(
        sales: DataFrame, status: str, reasons_col: str, end_date: Column
    ) -> DataFrame:
        return sales.select(
            F.explode(F.split(reasons_col, ",")).alias("reason"),
            F.lit(status).alias("status"),
            F.datediff(end_date, "held_since").cast("long").alias("days"),
            "amount_paid",
        )

    reached_bounds = F.filter(
        F.lit([0, *age_buckets]), lambda bound: bound <= F.greatest("days", F.lit(0))
    )
    return (
        explode_reasons(held, "held", "reasons", F.lit(as_of_date))
        .union(
            explode_reasons(released, "released", "first_reasons", F.col("released_on"))
        )
        .groupBy("reason", "status", F.array_max(reached_bounds).alias("min_days"))
        .agg(
            *sales_volume(),
            F.avg("days").alias("avg_days"),
            F.max("days").alias("max_days")
        )
    )
