"""Logistic loss and gradient of a linear model over a sparse dataset of any size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from forecourt.llm.learning import TrainingData, sigmoid
from forecourt.storage.scratch import staged

# A block with this many values uses about 50 MB.
_VALUES_PER_BATCH = 1 << 21
_ROWS_PER_BLOCK = 10_000


class _SparseBlock(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with an occurrence count for each row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def totals(self, model: np.ndarray, label: int) -> np.ndarray:
        margins = (
            np.bincount(self.rows, model[self.columns] * self.values, len(self.counts))
            + model[-1]
        )
        errors = self.counts * (sigmoid(margins) - label)
        loss = np.sum(self.counts * (np.logaddexp(0, margins) - label * margins))
        gradient = np.bincount(
            self.columns, errors[self.rows] * self.values, len(model) - 1
        )
        return np.concatenate([[loss], gradient, [errors.sum()]])


@contextmanager
def sparse_rows(
    features: DataFrame, width: int, values_at_once: int = _VALUES_PER_BATCH
) -> Iterator[TrainingData]:
    """Cache sparse rows of ``columns`` and ``values`` as training data for the duration of a ``with`` block.

    Duplicate rows are stored once with a count, in partitions of about ``values_at_once`` values. Each loss and
    gradient evaluation runs a Spark job, unless the data fits in one partition, in which case it is collected and
    evaluated on the driver. Both paths use every row.
    """
    with staged(features.groupBy("columns", "values").count()) as distinct:
        n_rows, n_values = (
            total or 0
            for total in distinct.agg(
                F.sum("count"), F.sum(F.size("values") + 1)
            ).first()
        )
        if n_values <= values_at_once:
            sorted_rows = (
                distinct.withColumn("order", F.xxhash64("columns", "values"))
                .toArrow()
                .sort_by("order")
            )
            yield TrainingData(n_rows, width, _to_sparse_block(sorted_rows).totals)
            return
        blocks_rdd = distinct.repartition(
            -(-n_values // values_at_once)
        ).rdd.mapPartitions(_iter_sparse_blocks)

        def compute_loss_and_gradient(model: np.ndarray, label: int) -> np.ndarray:
            return blocks_rdd.map(lambda block: block.totals(model, label)).treeReduce(
                np.add
            )

        blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield TrainingData(n_rows, width, compute_loss_and_gradient)
        finally:
            blocks_rdd.unpersist()


def _iter_sparse_blocks(rows: Iterable[Row]) -> Iterator[_SparseBlock]:
    for batch in batched(rows, _ROWS_PER_BLOCK):
        yield _to_sparse_block(pa.Table.from_pylist([row.asDict() for row in batch]))


def _to_sparse_block(rows: pa.Table) -> _SparseBlock:
    columns = rows["columns"].combine_chunks().cast(pa.list_(pa.int64()))
    values = rows["values"].combine_chunks().cast(pa.list_(pa.float64()))
    arrays = (
        columns.value_parent_indices(),
        columns.flatten(),
        values.flatten(),
        rows["count"],
    )
    return _SparseBlock(*(array.to_numpy() for array in arrays))
