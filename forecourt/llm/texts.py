"""Vectorized text splitting and hashing for Arrow batches, without allocating a Python object per word."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import ColumnOrName, as_column

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SEPARATOR, _LETTER, _SINGLE = 0, 1, 2


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaning the text with `sanitize_text`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into blocks with about ``target_bytes`` of ``text``, to limit memory use."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = to_utf8_buffer(batch["text"])
            split_points = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
            for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n texts and the n + 1 offsets that delimit them."""
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def between(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between each pair of consecutive ``offsets``. Empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def build_alphabet(letters: bytes, singles: bytes = b"(?!)") -> bytes:
    """Build a byte class table from two regexes: runs of ``letters`` form words, and ``singles`` are one-byte words."""

    def classify_byte(byte: bytes) -> int:
        return (
            _LETTER
            if re.match(letters, byte)
            else _SINGLE if re.match(singles, byte) else _SEPARATOR
        )

    return bytes(classify_byte(bytes([value])) for value in range(256))


NOT_WHITE_SPACE = build_alphabet(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = build_alphabet(rb"[0-9A-Za-z\x80-\xFF]")


class WordSpans(NamedTuple):
    """Word offsets for a batch of texts. Word i is ``data[starts[i]:ends[i]]``; text j starts at word ``bounds[j]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, alphabet: bytes) -> WordSpans:
    """Split non-null texts into words using a table from `build_alphabet`."""
    data, offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(alphabet), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[:-1] & byte_classes[1:] != _LETTER
    is_boundary[offsets] = True
    in_word = byte_classes != _SEPARATOR
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def get_word_bytes(words: WordSpans, indices: np.ndarray) -> pa.Array:
    """Return the bytes of the words at the given ``indices``."""
    offsets = np.append(
        np.column_stack([words.starts, words.ends]).ravel(), len(words.data)
    )
    return between(words.data, offsets).take(2 * indices)


def word_hashes(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading all of its bytes in 8-byte chunks."""
    lengths = words.ends - words.starts
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    word_indices, chunk_indices = expand_group_indices((lengths + 7) >> 3)
    remaining_bytes = lengths[word_indices] - 8 * chunk_indices
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    chunks = uint64_view[words.starts[word_indices] + 8 * chunk_indices] << excess_bits
    prefix_sums = np.cumsum(
        mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)
    )[remaining_bytes <= 8]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``size`` values along the first axis."""
    num_ngrams = max(len(values) - size + 1, 0)
    hashes = np.full_like(values[:num_ngrams], size)
    for shift in range(size):
        hashes *= _GOLDEN_GAMMA
        hashes += values[shift : shift + num_ngrams]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def permutation_multipliers(count: int) -> np.ndarray:
    """Return a column vector of fixed odd multipliers, each defining a pseudorandom permutation of 64-bit hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA)[
        :, None
    ] | np.uint64(1)


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for contiguous groups of the given sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(sizes) - sizes)[group_indices],
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than `numpy.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
