"""Regional revenue forecasts, used to distinguish regional underperformance from a slow month.

Trend and seasonality are estimated across the whole network, where they are far less noisy than in a single region.
Each region is assumed to keep its historical share of network revenue.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import TOTAL_TYPE
from forecourt.functions.times import month_key
from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize


def forecast_region_revenue(
    sales_by_region: DataFrame, first_month: date, horizon: int
) -> DataFrame:
    """Forecast revenue for ``horizon`` months starting at ``first_month``, with actuals where available.

    The model is fitted on earlier months only, and only regions present in those months are forecast.
    """
    start = F.lit(first_month.replace(day=1))
    valid_sales = sales_by_region.where(F.isnotnull("month") & F.isnotnull("region"))
    actuals = materialize(
        valid_sales.select("region", "month", "sales_count", "revenue")
    )
    # The step is the offset in months from the first forecast month, so historical steps are negative.
    history = actuals.select(
        "region",
        "sales_count",
        F.months_between(F.to_date("month"), start).cast("int").alias("step"),
        F.greatest(F.col("revenue").cast("double"), F.lit(0.0)).alias("amount"),
    ).where(F.col("step") < 0)

    network_totals = (
        history.groupBy("step", F.pmod("step", F.lit(12)).alias("season"))
        .agg(F.sum("amount").alias("amount"), F.sum("sales_count").alias("weight"))
        .where(F.col("amount") > 0)
    )
    trend = F.exp(F.col("step") * _monthly_log_growth(network_totals))
    # Weight by sales count so that a few misdated sales are not mistaken for a month with very low revenue.
    level = F.sum(F.col("weight") * F.col("amount") / trend) / F.sum("weight")
    baseline_level, total_revenue = network_totals.agg(level, F.sum("amount")).first()
    seasonality = network_totals.groupBy("season").agg(level.alias("level"))

    future = (
        history.groupBy("region")
        .agg(F.try_divide(F.sum("amount"), F.lit(total_revenue or 0.0)).alias("share"))
        .withColumn("step", F.explode(F.lit(list(range(horizon)))))
        .withColumns(
            {
                "season": F.col("step") % 12,
                "month": month_key(F.add_months(start, "step")),
            }
        )
    )
    forecast = F.zeroifnull(
        F.col("share") * F.coalesce("level", F.lit(baseline_level)) * trend
    )
    return lookup_join(
        lookup_join(future, seasonality, "season"),
        actuals,
        ["region", "month"],
        ["revenue"],
    ).select(
        "region",
        "month",
        F.zeroifnull("revenue").cast(TOTAL_TYPE).alias("revenue"),
        forecast.alias("forecast"),
    )


def _monthly_log_growth(network_totals: DataFrame) -> float:
    """Return the median monthly log growth, comparing the same month across years to remove seasonality."""
    season_window = Window.partitionBy("season").orderBy("step")
    log_ratio = F.log(F.col("amount") / F.lag("amount").over(season_window))
    growth = log_ratio / (F.col("step") - F.lag("step").over(season_window))
    return (
        network_totals.select(growth.alias("growth")).agg(F.median("growth")).first()[0]
        or 0.0
    )
