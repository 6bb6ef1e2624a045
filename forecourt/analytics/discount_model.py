"""Additive model of a sale's expected discount rate, used as a baseline for detecting unusual deals.

The expected rate is the global mean plus one effect per feature. This keeps predictions explainable,
as discount governance requires. It also scales to ids with millions of values: each feature's effects
are a table, fitted with an aggregation, applied with a join and never collected to the driver.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize

# Features in fitting order; each is fitted on the residuals of the previous ones.
# The numbers are prior sample sizes: each effect is shrunk as if it had this many extra sales with zero residual.
FEATURE_SIZES = {"calendar_month": 20, "segment": 20, "seller_id": 2, "vehicle_id": 30}


@dataclass(frozen=True)
class DiscountModel:
    """The mean discount rate and, for each feature, a lookup table from feature value to ``effect``."""

    INPUTS: ClassVar = ("sold_at", "segment", "seller_id", "vehicle_id")

    mean_rate: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, sales: DataFrame) -> "DiscountModel":
        """Fit the model on sales fact rows. The input is scanned once per feature, so it should be materialized."""
        model = cls(sales.agg(F.avg("discount_rate")).first()[0] or 0.0, {})
        residual = F.col("discount_rate") - F.col("expected_rate")
        for feature, prior_count in FEATURE_SIZES.items():
            by_value = model._add_up(sales).groupBy(feature)
            effects = by_value.agg(
                (F.sum(residual) / (F.count(residual) + prior_count)).alias("effect")
            )
            model = cls(
                model.mean_rate, {**model.effects, feature: materialize(effects)}
            )
        return model

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``expected_rate``, clipped to [-1, 1].

        Null and unseen feature values have zero effect. The amount paid is not used.
        """
        clipped_rate = F.greatest(
            F.lit(-1.0), F.least(F.lit(1.0), F.col("expected_rate"))
        )
        return self._add_up(sales).select(
            *sales.columns, clipped_rate.alias("expected_rate")
        )

    def _add_up(self, sales: DataFrame) -> DataFrame:
        sales = sales.withColumns(
            {
                "calendar_month": F.month("sold_at"),
                "expected_rate": F.lit(self.mean_rate),
            }
        )
        for feature, effects in self.effects.items():
            adjusted_rate = F.col("expected_rate") + F.zeroifnull("effect")
            sales = (
                lookup_join(sales, effects, feature)
                .withColumn("expected_rate", adjusted_rate)
                .drop("effect")
            )
        return sales
