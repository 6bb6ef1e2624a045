"""Identify rows that cannot match before a join, to avoid shuffling their text."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import from_records

_MAX_BITMAP_WORDS = 1 << 20


def might_be_in(df: DataFrame, column: str) -> Column:
    """Build a single-hash Bloom filter predicate over the values of ``column`` in ``df``.

    The bitmap is capped at 8 MB. False positives increase as it fills, but there are no false negatives.
    The lookup runs natively in Spark, so a task that also calls a Python UDF does not need a second Python worker.
    """
    bitmap = np.zeros(min(df.count() + 1, _MAX_BITMAP_WORDS), np.int64)
    position = F.pmod(F.xxhash64(column), F.lit(64 * len(bitmap)))
    word_index = F.shiftright(position, 6).cast("int")
    bit_offset = (position % 64).cast("int")
    set_bits = df.select(word_index.alias("cell"), bit_offset.alias("bit"))
    bitmap_words = (
        set_bits.groupBy("cell")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .toArrow()
    )
    bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
    bitmap_subquery = from_records(
        df.sparkSession, [{"bitmap": bitmap}], "bitmap array<long>"
    ).scalar()
    return F.getbit(F.get(bitmap_subquery, word_index), bit_offset) == 1
