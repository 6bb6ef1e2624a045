"""Tests for tokenization, chunking and best-two-fit sequence packing."""

import json
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.packing import best_two_fit, pack_pieces, build_sequences
from forecourt.llm.queries import TOKENIZER_FILE, packed_pieces, read_table
from forecourt.llm.tokenizing import tokenize_into_pieces
from forecourt.llm.vocabulary import resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, random_text


def reference_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def assert_contiguous_sequences(packed, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    by_sequence = defaultdict(list)
    for row in packed:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(by_sequence)


def make_edge_case_rows():
    rng = random.Random(0)
    fragments = [
        *" \n\t'<|.,!é😀\u00a0\u2003\u0085\x1c中",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "It",
        "the",
        "42",
        "<|endoftext|>",
    ]
    return [
        *EDGE_CASE_ROWS,
        *(
            (n, "".join(rng.choices(fragments, k=rng.randrange(25))))
            for n in range(100, 3000)
        ),
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(corpus, name):
    path = resolve_vocabulary_path(name)
    rows = make_edge_case_rows()
    actual = tokenize_into_pieces(corpus(*rows), path, capacity=16).collect()
    assert sort_rows(actual) == sort_rows(reference_pieces(rows, path, 16))


def test_tokenization_respects_whitespace_merges_in_vocabulary(corpus, tmp_path):
    config = json.loads(resolve_vocabulary_path(TOKENIZER_FILE).read_text())
    for token_id, pair in enumerate(
        [["Ġ", "Ġ"], ["Ċ", "Ġ"], ["Ġ", "Ċ"], ["ĉ", "Ġ"]], 60_000
    ):
        config["model"]["vocab"]["".join(pair)] = token_id
        config["model"]["merges"].insert(0, pair)
    path = tmp_path / "tokenizer.json"
    rows = make_edge_case_rows()
    path.write_text(json.dumps(config))
    assert sort_rows(tokenize_into_pieces(corpus(*rows), path).collect()) == sort_rows(
        reference_pieces(rows, path, 2048)
    )


def test_swaps_smallest_piece_for_better_fitting_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[index] for index in indices] for indices in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 40), max_size=25))
@settings(deadline=None, database=None, max_examples=300)
def test_bin_fill_matches_greedy_packing_with_best_swap(lengths):
    remaining = sorted(lengths, reverse=True)
    bins = list(best_two_fit(lengths, 40))
    for indices in bins:
        greedy, skipped = [], []
        for size in remaining:
            (greedy if sum(greedy) + size <= 40 else skipped).append(size)
        swap_totals = [
            sum(greedy[:-1]) + a + b
            for a, b in combinations(skipped, 2)
            if len(greedy) > 1
        ]
        assert sum(lengths[index] for index in indices) == max(
            t for t in [sum(greedy), *swap_totals] if t <= 40
        )
        for index in indices:
            remaining.remove(lengths[index])
    assert sorted(index for indices in bins for index in indices) == list(
        range(len(lengths))
    )


def test_packing_round_trip_preserves_all_pieces(corpus):
    rows = [*EDGE_CASE_ROWS, *((n, random_text(n % 90, n)) for n in range(100, 400))]
    path = resolve_vocabulary_path(TOKENIZER_FILE)
    packed = pack_pieces(
        tokenize_into_pieces(corpus(*rows), path, capacity=128),
        capacity=128,
        pool_size=50,
    )
    assert_contiguous_sequences(packed.collect(), 128)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in build_sequences(packed).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 128], strict=True
        )
    ]
    assert sort_rows(unpacked) == sort_rows(
        (piece[0], piece[-1]) for piece in reference_pieces(rows, path, 128)
    )


def test_pieces_with_invalid_length_get_null_sequence_id(frame):
    pieces = frame(
        "length long, offset string, serial string",
        *((n, "old", "mine") for n in (None, 0, 9, 8, 4, 4)),
    )
    packed = pack_pieces(pieces, capacity=8).collect()
    assert {row.length for row in packed if row.sequence_id is None} == {None, 0, 9}
    assert (
        assert_contiguous_sequences(
            [row for row in packed if row.sequence_id is not None], 8
        )
        == 2
    )
    assert {row.serial for row in packed} == {"mine"}


def test_empty_corpus_produces_no_sequences(corpus):
    assert (
        build_sequences(
            pack_pieces(
                tokenize_into_pieces(corpus(), resolve_vocabulary_path(TOKENIZER_FILE))
            )
        ).collect()
        == []
    )


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, corpus_dir):
    packed = packed_pieces(spark, corpus_dir).collect()
    rows = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(
            rows, resolve_vocabulary_path(TOKENIZER_FILE), 2048
        )
    ]
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert (
        assert_contiguous_sequences(packed, 2048)
        <= 1.01 * sum(row.length for row in packed) / 2048
    )
