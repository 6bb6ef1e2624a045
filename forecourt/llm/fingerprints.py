"""Order MinHash fingerprints, whose similarity decreases as the edit distance between two texts increases.

Standard MinHash treats a text as a set, so it ignores reordering and repetition. Order MinHash numbers the
occurrences of each k-mer and treats them as distinct elements. Each hash function selects its few smallest elements,
whose k-mers are then hashed together in text order. See Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance" (2019).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.frames import ColumnOrName
from forecourt.llm.texts import (
    ngram_hashes,
    mix64,
    permutation_multipliers,
    sanitize_text,
)

_HALF_BITS = np.uint64(32)
_RANKS_PER_BATCH = 1 << 17


def fingerprint(
    text: ColumnOrName = "text", *, k: int = 8, tuple_size: int = 2, tuples: int = 64
) -> Column:
    """Compute a text's fingerprint: eight hex digits for each of ``tuples`` tuples of ``tuple_size`` k-mers.

    A k-mer is ``k`` consecutive code points. Equal texts have equal fingerprints. Text that is too short for one
    tuple is padded, and null is treated as an empty string. This is a column expression, so it requires no
    shuffle and preserves all rows and other columns.
    """
    if min(k, tuple_size, tuples) < 1:
        raise ValueError(
            "k, the size of a tuple and the number of tuples must be positive"
        )
    multipliers = permutation_multipliers(tuples).astype(np.uint32)

    @F.arrow_udf("string")
    def order_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_sketch(value.as_py(), k, tuple_size, multipliers)
                for value in texts
            ),
            pa.string(),
        )

    return order_minhash(sanitize_text(text))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching tuples, from 0 to 1, or null if either fingerprint is null.

    Both fingerprints must have been computed with the same parameters.
    """
    tuples = [F.regexp_extract_all(col, F.lit(".{8}"), 0) for col in (left, right)]
    match_count = F.aggregate(
        F.zip_with(*tuples, lambda a, b: (a == b).cast("int")),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.try_divide(8 * match_count, F.length(left))


def _compute_sketch(text: str, k: int, tuple_size: int, multipliers: np.ndarray) -> str:
    code_points = np.frombuffer(
        text.encode("utf-32-le").ljust(4 * (k + tuple_size - 1), b"\xff"), "<u4"
    )
    kmers = ngram_hashes(code_points.astype(np.uint64), k) << _HALF_BITS
    indices = np.arange(len(kmers), dtype=np.uint64)

    # Pack the position into the low 32 bits so a single sort groups each k-mer's occurrences in text order.
    sorted_kmers = np.sort(kmers | indices)
    positions = sorted_kmers.astype(np.uint32)
    sorted_kmers -= positions
    run_starts = indices.copy()
    run_starts[1:] *= sorted_kmers[1:] != sorted_kmers[:-1]
    occurrences = indices - np.maximum.accumulate(run_starts)
    elements = mix64(sorted_kmers | occurrences).astype(np.uint32) | np.uint32(1)

    batch_size = max(_RANKS_PER_BATCH // len(elements), 1)
    selected_idx = [
        _k_smallest_indices(
            multipliers[start : start + batch_size] * elements, tuple_size
        )
        for start in range(0, len(multipliers), batch_size)
    ]
    selected_kmers = (
        kmers[np.sort(positions[np.hstack(selected_idx)], axis=0)] >> _HALF_BITS
    )
    return ngram_hashes(selected_kmers, tuple_size).astype(">u4").tobytes().hex()


def _k_smallest_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest values in each row, overwriting those values in ``ranks``.

    The result has shape ``(count, len(ranks))``, with the indices of the smallest values first.
    """
    row_idx = np.arange(len(ranks))
    result = np.empty((count, len(ranks)), np.intp)
    for min_idx in result:
        ranks.argmin(axis=1, out=min_idx)
        ranks[row_idx, min_idx] = 0xFFFFFFFF
    return result
