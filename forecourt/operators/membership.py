"""Bloom filter membership tests that exclude rows not in a large key set without a shuffle."""

import struct

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import from_records

MAX_BITS = 1 << 27

_BITS_PER_ROW = 8

# The size of the bitmap that ``bitmap_construct_agg`` returns.
_PAGE_BITS = 1 << 15


def might_match_keys(
    keys_df: DataFrame, row_count: int, max_bits: int = MAX_BITS
) -> Column:
    """Build a Bloom filter predicate for the keys in ``keys_df``, sized for a table of ``row_count`` rows.

    The table must have the columns of ``keys_df``, with the same types. The predicate is never null and has no
    false negatives. It probes a bitmap of key hashes, which takes at most 16 MB by default. The false positive
    rate rises as the bitmap fills, so rows that pass still need an exact check.
    """
    num_pages = max(min(row_count * _BITS_PER_ROW, max_bits) // _PAGE_BITS, 1)
    bit_index = F.pmod(F.xxhash64(*keys_df.columns), num_pages * _PAGE_BITS)
    by_page = keys_df.groupBy(F.floor(bit_index / _PAGE_BITS))
    page_bitmaps = dict(
        by_page.agg(F.bitmap_construct_agg(bit_index % _PAGE_BITS)).collect()
    )
    if not page_bitmaps:
        return F.lit(False)
    bitmap = b"".join(
        page_bitmaps.get(page, bytes(_PAGE_BITS // 8)) for page in range(num_pages)
    )
    record = {"words": struct.unpack(f"<{len(bitmap) // 8}q", bitmap)}
    # Use a scalar subquery, because a literal would be printed in full in every query plan description.
    words = from_records(keys_df.sparkSession, [record], "words array<bigint>").scalar()
    return (
        F.getbit(
            F.get(words, F.floor(bit_index / 64).cast("int")),
            (bit_index % 64).cast("int"),
        )
        == 1
    )
