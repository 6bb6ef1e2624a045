"""Range partitioning helpers for splitting ordered computations across tasks."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_SAMPLES_PER_RANGE = 16


def sample_range_boundaries(
    df: DataFrame, column: str, rows_per_range: int
) -> tuple[Column, int]:
    """Return an ascending array of range boundaries, about ``rows_per_range`` rows apart, and its length.

    The boundaries are sampled from ``column``, as in Spark's own range partitioning. A value frequent enough to
    span several ranges is almost certain to become a boundary.
    """
    stride = min(_SAMPLES_PER_RANGE, rows_per_range)
    sample_df = df.select(column).sample(stride / rows_per_range, seed=0)
    candidates = F.filter(
        F.sort_array(F.collect_list(column)),
        lambda _, index: index % stride == stride - 1,
    )
    boundaries = sample_df.agg(
        F.array_distinct(candidates.cast("array<string>"))
    ).first()[0]
    boundary_strings = F.from_json(F.lit(json.dumps(boundaries)), "array<string>")
    return boundary_strings.cast(ArrayType(df.schema[column].dataType)), len(boundaries)


def count_boundaries_below(
    value: Column, boundaries: Column, num_boundaries: int
) -> Column:
    """Count the ascending ``boundaries`` that are less than ``value`` using binary search; 0 for null."""

    def bisect(position: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, position + step - 1) < value, position + step
        ).otherwise(position)

    steps = F.lit([1 << power for power in range(num_boundaries.bit_length(), -1, -1)])
    return F.aggregate(steps, F.lit(0), bisect)
