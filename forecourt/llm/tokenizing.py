"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import re
import struct
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from forecourt.llm.texts import (
    between,
    blocks,
    select_id_and_text,
    expand_group_indices,
    to_utf8_buffer,
)
from forecourt.llm.vocabulary import BYTES_TO_UNICODE, read_vocabulary_file

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 1 << 19

# UTF-8 lead bytes that never start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE_LEAD_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
_BEFORE_FIRST, _BETWEEN = 1, 2
# Latin letters with an optional leading space, which a byte-level pre-tokenizer passes to the model unsplit.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: Path | str,
    *,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, an index ``piece``, its ``start`` and ``length`` in the document's tokens, and its
    ``ids`` as little-endian 32-bit integers. Only documents exceeding ``capacity`` are split: the first chunk holds
    the remainder and all others are full. Null or empty text yields only the EOS token. Every row is tokenized,
    including duplicates and rows with a null id.

    With a standard byte-level tokenizer, each task encodes each distinct word once, which produces the same ids as
    encoding full texts and is much faster. Other tokenizers encode the full texts.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    tokenizer_json = read_vocabulary_file(tokenizer_file)
    boundary_table = _build_token_boundary_table(json.loads(tokenizer_json))
    encode_by_word = boundary_table.any()
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model

        @lru_cache(_WORD_CACHE_SIZE if encode_by_word else 0)
        def encode(segment: bytes) -> bytes:
            if encode_by_word and _PLAIN_WORD.fullmatch(segment.decode()):
                ids = [
                    token.id
                    for token in model.tokenize(
                        charmap_decode(segment, "strict", BYTES_TO_UNICODE)[0]
                    )
                ]
            else:
                ids = tokenizer.encode(segment.decode(), add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)

        for block in blocks(batches, 1 << 22):
            data, offsets = to_utf8_buffer(block["text"])
            split_points = _find_safe_split_points(data, offsets, boundary_table)
            dict_array = between(data, split_points).dictionary_encode()
            encoded = pa.array(
                map(encode, dict_array.dictionary.to_numpy(False)), pa.large_binary()
            )
            ids, id_offsets = to_utf8_buffer(encoded.take(dict_array.indices))
            id_offsets = (
                id_offsets[np.searchsorted(split_points, offsets)]
                // TOKEN_ID_DTYPE.itemsize
            )
            ids_with_eos = np.insert(ids.view(TOKEN_ID_DTYPE), id_offsets[1:], eos_id)
            yield _split_into_pieces(
                block["doc_id"], ids_with_eos, np.diff(id_offsets) + 1, capacity
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_token_boundary_table(config: dict) -> np.ndarray:
    """Map each pair of adjacent bytes to `_BEFORE_FIRST` and `_BETWEEN` flags marking guaranteed token boundaries.

    A byte-level tokenizer starts a new token at the last space before a word, emits a newline in that position as a
    separate token, and never merges a letter with the punctuation after it. Added tokens are never split.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    flags = np.zeros((256, 256), np.uint8)
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
        and not any(_PLAIN_WORD.fullmatch(token["content"]) for token in added_tokens)
    ):
        flags[ord(" "), _VISIBLE_LEAD_BYTES] = _BEFORE_FIRST
        flags[ord("\n"), _VISIBLE_LEAD_BYTES] = _BEFORE_FIRST | _BETWEEN
        flags[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = (
            _BETWEEN
        )
    for content in (list(token["content"].encode()) for token in added_tokens):
        flags[:, content[0]] = flags[content[:-1], content[1:]] = 0
    return flags.ravel()


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, boundary_table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of text boundaries and of guaranteed token boundaries within each text."""
    flags = np.zeros(len(data) + 2, np.uint8)
    flags[1 : len(data)] = boundary_table[data[:-1].astype(np.uint16) << 8 | data[1:]]
    flags[offsets] = _BETWEEN
    return np.flatnonzero((flags[:-1] & _BETWEEN | flags[1:] & _BEFORE_FIRST) != 0)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split concatenated token ids into per-document chunks, given the token counts in ``doc_lengths``."""
    doc_indices, chunk_indices = expand_group_indices(-(-doc_lengths // capacity))
    ends = ((doc_lengths - 1) % capacity + 1)[doc_indices] + chunk_indices * capacity
    lengths = np.minimum(ends, capacity)
    byte_offsets = np.concatenate([[0], np.cumsum(lengths)]) * TOKEN_ID_DTYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": between(ids.view(np.uint8), byte_offsets).cast(pa.binary()),
        }
    )
