"""Detect benchmark contamination in training documents using winnowing.

The minimum k-gram hash in each sliding window of words is selected as a fingerprint. Adjacent windows usually select
the same hash, so there are far fewer fingerprints than windows. Selection depends only on the window's contents, so
texts that share a window always share a fingerprint. See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.texts import (
    LETTERS_AND_DIGITS,
    blocks,
    ngram_hashes,
    select_id_and_text,
    get_word_bytes,
    split_words,
    expand_group_indices,
    sanitize_text,
    word_hashes,
)
from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize

# Each fingerprint stores the words covered by all windows that selected it, beginning at word offset ``start``.
_FINGERPRINTS_SCHEMA = "n_words long, prints array<struct<fingerprint: long, size: long, start: long, words: array<string>>>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    k: int = 5,
    filter_bits: int = 26,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is ``window``
    consecutive words of an item, or the entire item if it is shorter. The result has ``doc_id``, ``n_words``, the
    maximal matching ``spans`` (zero-based word offsets, end exclusive), their total length ``n_hit``, the matching
    ``item_ids`` as sorted strings, and a ``contaminated`` flag.

    A bitmap filter of 2 ** ``filter_bits`` bits drops most non-matching fingerprints before the shuffle. The rest
    are joined to the benchmark fingerprints, expanded to windows and compared word for word. Results are therefore
    exact for any benchmark size; false positives in the bitmap only affect performance.

    Null text has no words. Each document row is evaluated independently, even if its ID is null or duplicated.
    Duplicate items count once. Items with a null ID contribute to ``spans`` but are omitted from ``item_ids``.
    """
    if not 1 <= k <= window or not 6 <= filter_bits <= 30:
        raise ValueError(
            "k must lie between 1 and the window, and filter_bits between 6 and 30"
        )
    items_df = benchmark_df.select(
        F.col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    )
    winnowed_items_df = _winnow_texts(items_df, k, lambda n: [np.minimum(n, window)])
    item_fingerprints_df = materialize(
        winnowed_items_df.select("item_id", F.inline("prints"))
    )
    window_sizes = [
        row.size for row in item_fingerprints_df.select("size").distinct().collect()
    ] or [window]
    winnowed_docs_df = _winnow_texts(
        select_id_and_text(docs_df),
        k,
        lambda n: [np.full_like(n, size) for size in window_sizes],
        _build_bitmap_filter(item_fingerprints_df, filter_bits),
    )
    indexed_docs_df = materialize(
        winnowed_docs_df.withColumn("serial", F.monotonically_increasing_id())
    )

    lookup_df = item_fingerprints_df.select(
        "fingerprint", F.lit(True).alias("known")
    ).distinct()
    candidates_df = lookup_join(
        indexed_docs_df.select("serial", F.inline("prints")), lookup_df, "fingerprint"
    ).where("known")
    return (
        indexed_docs_df.join(
            _match_windows(
                _expand_to_windows(candidates_df),
                _expand_to_windows(item_fingerprints_df),
            ),
            "serial",
            "left",
        )
        .select(
            "doc_id",
            "n_words",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("spans", "item_ids")
            ),
        )
        .withColumn(
            "n_hit",
            F.aggregate(
                "spans",
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
        )
        .withColumn("contaminated", F.size("spans") > 0)
    )


def _winnow_texts(
    texts_df: DataFrame,
    k: int,
    get_window_sizes: Callable,
    prefilter: Callable | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``prints``. The first input column must be the ID.

    ``get_window_sizes`` maps the texts' word counts to one array of window sizes per pass.
    """
    id_col, id_type = texts_df.dtypes[0]

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(pc.ascii_lower(block["text"]), LETTERS_AND_DIGITS)
            word_counts = np.diff(words.bounds)
            fingerprints = _compute_fingerprints(
                word_hashes(words), words.bounds, get_window_sizes(word_counts), k
            )
            if prefilter:
                fingerprints = fingerprints[:, prefilter(fingerprints[0])]
            fingerprint, size, start, end = fingerprints[
                :, np.argsort(fingerprints[2], kind="stable")
            ]
            fingerprint_idx, offsets = expand_group_indices(end - start)
            span_words = _to_list_array(
                get_word_bytes(words, start[fingerprint_idx] + offsets).cast(
                    pa.string()
                ),
                end - start,
            )
            text_idx = np.searchsorted(words.bounds, start, side="right") - 1
            fields = {
                "fingerprint": fingerprint,
                "size": size,
                "start": start - words.bounds[text_idx],
                "words": span_words,
            }
            fingerprints_by_text = _to_list_array(
                pa.record_batch(fields).to_struct_array(),
                np.bincount(text_idx, minlength=len(word_counts)),
            )
            yield pa.record_batch(
                {
                    id_col: block[id_col],
                    "n_words": word_counts,
                    "prints": fingerprints_by_text,
                }
            )

    return texts_df.mapInArrow(winnow, f"{id_col} {id_type}, {_FINGERPRINTS_SCHEMA}")


def _compute_fingerprints(
    hashes: np.ndarray, bounds: np.ndarray, sizes_by_pass: Sequence[np.ndarray], k: int
) -> np.ndarray:
    """Return a (4, n) array: each fingerprint, its window size, and the start and end of the span its windows cover."""
    results = [np.empty((4, 0), np.int64)]
    for window_sizes in sizes_by_pass:
        window_counts = np.maximum(np.diff(bounds) - window_sizes + 1, 0)
        for size in np.unique(
            window_sizes[(window_sizes > 0) & (window_counts > 0)]
        ).tolist():
            kgram_hashes = ngram_hashes(hashes, min(k, size)).view(np.int64)
            text_idx, offsets = expand_group_indices(
                window_counts * (window_sizes == size)
            )
            starts = bounds[text_idx] + offsets
            min_idx = (
                starts
                + sliding_window_view(kgram_hashes, max(size - k, 0) + 1).argmin(
                    axis=1
                )[starts]
            )
            run_starts = np.flatnonzero(np.diff(min_idx, prepend=-1))
            ends = starts[np.append(run_starts[1:], len(min_idx)) - 1] + size
            results.append(
                np.stack(
                    [
                        kgram_hashes[min_idx[run_starts]],
                        np.full_like(run_starts, size),
                        starts[run_starts],
                        ends,
                    ]
                )
            )
    return np.hstack(results)


def _build_bitmap_filter(
    fingerprints_df: DataFrame, filter_bits: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership filter of 2 ** ``filter_bits`` bits. It allows false positives but no false negatives."""
    cell_mask = (1 << filter_bits - 6) - 1
    cells = (
        fingerprints_df.groupBy(
            F.shiftright("fingerprint", 6).bitwiseAND(cell_mask).alias("cell")
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(cell_mask + 1, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_bitmap = fingerprints_df.sparkSession.sparkContext.broadcast(bitmap)
    return (
        lambda values: broadcast_bitmap.value[(values >> 6) & cell_mask]
        >> (values & 63)
        & 1
        == 1
    )


def _expand_to_windows(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it, with its text, ``start`` and ``end``."""
    return (
        fingerprints_df.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size")))
        )
        .withColumn(
            "window",
            F.array_join(F.slice("words", F.col("shift") + 1, F.col("size")), " "),
        )
        .withColumn("start", F.col("start") + F.col("shift"))
        .withColumn("end", F.col("start") + F.col("size"))
    )


def _match_windows(doc_windows_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for each document that shares a window with a benchmark item.

    Positions are grouped by document and window before the join, then collected only from each window's subtotal
    row in the grouping sets. This avoids a fan-out of a passage's occurrences by the items that contain it.
    """
    positions_df = doc_windows_df.groupBy("serial", "window").agg(
        F.collect_set(F.struct("start", "end")).alias("places")
    )
    grouped_items = item_windows_df.groupingSets(
        [["window", "item_id"], ["window"]], "window", "item_id"
    )
    matched_positions = F.flatten(
        F.collect_list(F.when(F.col("itself"), F.col("places")))
    )
    return (
        lookup_join(
            positions_df,
            grouped_items.agg((F.grouping("item_id") == 1).alias("itself")),
            "window",
        )
        .where(F.isnotnull("itself"))
        .groupBy("serial")
        .agg(
            matched_positions.alias("windows"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .select(
            "serial",
            _merge_windows(F.col("windows")).alias("spans"),
            F.sort_array("item_ids").alias("item_ids"),
        )
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans by finding gaps between the sorted ends and starts."""
    ends = F.array_prepend(F.sort_array(windows.end), F.lit(None))
    starts = F.sort_array(windows.start)

    def find_boundaries(selector: Callable[[Column, Column], Column]) -> Column:
        boundaries = F.zip_with(
            ends,
            starts,
            lambda end, start: F.when(
                F.nvl(end < start, F.lit(True)), selector(end, start)
            ),
        )
        return F.array_compact(boundaries)

    span_starts = find_boundaries(lambda end, start: start)
    span_ends = find_boundaries(lambda end, start: end)
    return F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
