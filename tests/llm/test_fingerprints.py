"""Tests for Order MinHash fingerprints."""

from collections import Counter

import numpy as np
import pytest

from forecourt.llm.fingerprints import fingerprint, fingerprint_similarity
from forecourt.llm.texts import ngram_hashes, mix64, permutation_multipliers
from tests.llm.corpora import EDGE_CASE_ROWS, random_text, with_edits


def reference_fingerprint(text, k, tuple_size, n_tuples):
    """Compute Order MinHash from its definition, one k-mer and one hash function at a time."""
    kmers = [
        int(value) % 2**32
        for value in ngram_hashes(np.array([*map(ord, text)], np.uint64), k)
    ]
    occurrences, elements = Counter(), []
    for kmer in kmers:
        elements.append(
            int(mix64(np.array([kmer << 32 | occurrences[kmer]], np.uint64))[0]) | 1
        )
        occurrences[kmer] += 1
    signature = ""
    for multiplier in permutation_multipliers(n_tuples)[:, 0].tolist():
        positions = sorted(
            sorted(range(len(kmers)), key=lambda i: multiplier * elements[i] % 2**32)[
                :tuple_size
            ]
        )
        ordered_kmers = np.array([kmers[i] for i in positions], np.uint64)
        signature += f"{int(ngram_hashes(ordered_kmers, tuple_size)[0]) % 2**32:08x}"
    return signature


@pytest.fixture
def likenesses(frame):
    def compute_similarities(text, *others):
        pairs = frame("one string, other string", *((text, other) for other in others))
        fingerprints = [fingerprint(name, tuples=256) for name in pairs.columns]
        return [
            row[0]
            for row in pairs.select(fingerprint_similarity(*fingerprints)).collect()
        ]

    return compute_similarities


@pytest.mark.parametrize("k, tuple_size", [(8, 2), (2, 3)])
def test_fingerprints_match_reference(corpus, k, tuple_size):
    docs = corpus(
        (1, random_text(40, 1)),
        (2, "abab😀" * 30),
        (3, random_text(2000, 2, vocabulary=5)),
    )
    for text, actual in docs.select(
        "text", fingerprint(k=k, tuple_size=tuple_size, tuples=32)
    ).collect():
        assert actual == reference_fingerprint(text, k, tuple_size, 32)


def test_similarity_decreases_with_edit_count(likenesses):
    text = random_text(400, 1)
    scores = likenesses(
        text,
        text,
        *(with_edits(text, n_edits, 1) for n_edits in (10, 60, 200)),
        random_text(400, 2),
    )
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[-1] < 0.01


def test_similarity_reflects_reordering_repetition_and_suffix_changes(likenesses):
    prefix = random_text(3000, 1)
    suffix = random_text(3000, 2)
    swapped, doubled, changed_suffix = likenesses(
        prefix + suffix,
        suffix + prefix,
        2 * (prefix + suffix),
        prefix + random_text(3000, 3),
    )
    assert (
        0.35 < swapped < 0.65 and 0.15 < doubled < 0.35 and 0.04 < changed_suffix < 0.2
    )


def test_edge_case_rows(corpus):
    actual = corpus(*EDGE_CASE_ROWS).select("text", fingerprint()).collect()
    by_text = dict(actual)
    assert len(actual) == len(EDGE_CASE_ROWS) and len(set(actual)) == len(by_text)
    assert (
        by_text[None] == by_text[""] and len(set(by_text.values())) == len(by_text) - 1
    )
    assert {len(signature) for signature in by_text.values()} == {512}
    assert corpus().select(fingerprint()).collect() == []
