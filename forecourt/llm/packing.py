"""Pack document pieces into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. If space remains, its shortest piece is swapped
for the best-fitting pair of unpacked pieces, provided that this leaves less unused space. See Friesen and Langston,
"Analysis of a compound bin packing algorithm" (1991).
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.storage.scratch import materialize


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, pool_size: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that no sequence exceeds ``capacity``.

    ``pieces`` has a ``doc_id``, a ``piece`` number and a ``length``, as returned by `tokenize_into_pieces`. A
    full-length piece forms its own sequence and is never shuffled. Shorter pieces are hash-partitioned into pools of
    about ``pool_size`` that are packed independently. Each pool has the same length distribution as the corpus, so
    little packing efficiency is lost. Sequence ids are unique but not consecutive.

    Every row is assigned once, including duplicates and rows with a null id. A piece whose length is null or outside
    1 to ``capacity`` gets nulls in both new columns. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    all others are preserved.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("The capacity and the size of a pool must be positive")
    # Materialize with a row id so that tokenization is not recomputed and retried tasks see the same rows.
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    is_short = F.col("length").between(1, capacity - 1).eqNullSafe(True)
    is_full = F.col("length") == capacity
    unpooled = indexed.where(~is_short).select(
        "row",
        F.when(is_full, F.col("serial")).alias("sequence_id"),
        F.when(is_full, F.lit(0).cast("long")).alias("offset"),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("serial")
        lengths = pool["length"].to_numpy().tolist()
        row_ids = pool["serial"].to_numpy()
        sequence_ids = np.empty_like(row_ids)
        offsets = np.empty_like(row_ids)
        for indices in best_two_fit(lengths, capacity):
            offset = 0
            for index in indices:
                sequence_ids[index], offsets[index] = row_ids[indices[0]], offset
                offset += lengths[index]
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    short_pieces = indexed.where(is_short)
    n_pools = max(ceil(short_pieces.count() / pool_size), 1)
    pooled = short_pieces.withColumn(
        "pool", F.pmod(F.xxhash64("serial"), F.lit(n_pools))
    ).groupBy("pool")
    return unpooled.unionByName(pooled.applyInArrow(pack_pool, unpooled.schema)).select(
        "row.*", "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.where(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin as a list of indices into ``lengths``. Every length must be between 1 and ``capacity``."""
    pending = _PendingPieces(lengths)
    while pending.sizes:
        indices, free_space = [], capacity
        while size := pending.largest_within(free_space):
            indices.append(pending.take(size))
            free_space -= size
        smallest_size = lengths[indices[-1]]
        # Never swap out a bin's only piece: it is the longest remaining and would not pack better in a later bin.
        pair = (
            pending.best_pair(free_space + smallest_size)
            if free_space and len(indices) > 1
            else ()
        )
        if sum(pair) > smallest_size:
            pending.put(indices.pop(), smallest_size)
            indices += [pending.take(size) for size in pair]
        yield indices


class _PendingPieces:
    """Unpacked pieces indexed by size. Search cost depends on the number of distinct sizes, not of pieces."""

    def __init__(self, lengths: Sequence[int]):
        self.sizes: list[int] = []
        self._members = defaultdict(list)
        for index, size in enumerate(lengths):
            self.put(index, size)

    def put(self, index: int, size: int) -> None:
        if not self._members[size]:
            insort(self.sizes, size)
        self._members[size].append(index)

    def take(self, size: int) -> int:
        if len(self._members[size]) == 1:
            del self.sizes[bisect_right(self.sizes, size) - 1]
        return self._members[size].pop()

    def largest_within(self, free_space: int) -> int:
        n_fitting = bisect_right(self.sizes, free_space)
        return self.sizes[n_fitting - 1] if n_fitting else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the sizes of the two pieces that best fill ``free_space``, or an empty tuple if no pair fits."""
        best = ()
        low = 0
        high = bisect_right(self.sizes, free_space) - 1
        while low <= high and sum(best) < free_space:
            pair = self.sizes[high], self.sizes[low]
            if sum(pair) > free_space:
                high = bisect_right(self.sizes, free_space - pair[1]) - 1
                continue
            if sum(pair) > sum(best) and (
                low < high or len(self._members[pair[0]]) > 1
            ):
                best = pair
            low += 1
        return best
