"""Tests for winnowing-based decontamination against a brute-force sliding window search."""

import random
import re
from collections import defaultdict

import pytest

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.queries import benchmark_overlap
from forecourt.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from tests.llm.comparison import run_corpus_sql
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, random_text

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_search(rows, items, window=10):
    """Yield each document's id, word count, matched word positions and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[words[start : start + window]].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = split_words(text)
        positions = set()
        item_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), sorted(positions), sorted(map(str, item_ids - {None}))


def assert_matches_reference(docs, benchmark, **options):
    actual = find_contamination(docs, benchmark, **options).collect()
    hits = [
        [position for span in row.spans for position in range(span.start, span.end)]
        for row in actual
    ]
    expected = reference_search(
        docs.select("doc_id", "text").collect(),
        benchmark.collect(),
        options.get("window", 10),
    )
    assert sort_rows(
        (r.doc_id, r.n_words, h, r.item_ids) for r, h in zip(actual, hits)
    ) == sort_rows(expected)
    for row, positions in zip(actual, hits, strict=True):
        assert (row.n_hit, row.contaminated) == (len(positions), bool(positions))
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


@pytest.mark.parametrize(
    "options", [{}, {"k": 1, "filter_bits": 6}, {"window": 7, "k": 7}]
)
def test_repetitive_texts_with_varying_item_lengths(corpus, frame, options):
    rng = random.Random(1)
    items = [(n, random_text(n % 25 + 4, n, vocabulary=3)) for n in range(60)]
    rows = [
        (n, f"{random_text(n % 40, -n, 3)}, {rng.choice(items)[1][n % 9 :].upper()}!")
        for n in range(300)
    ]
    assert_matches_reference(corpus(*rows), frame(ITEMS_SCHEMA, *items), **options)


def test_match_requires_ten_consecutive_words(corpus, frame):
    words = random_text(30, 1).split()
    docs = corpus(
        (1, " ".join(words[3:12])),
        (2, " ".join(words[12:20])),
        (3, "so " + " ".join(words[20:])),
    )
    actual = find_contamination(docs, frame(ITEMS_SCHEMA, (8, " ".join(words))))
    assert sorted(actual.select("doc_id", "spans").collect()) == [
        (1, []),
        (2, []),
        (3, [(1, 11)]),
    ]


def test_repeated_passage_shared_by_many_items(corpus, frame):
    preamble = random_text(20, 1)
    items = [(n, f"{preamble} question{n}") for n in range(2000)]
    assert_matches_reference(
        corpus((1, f"{preamble} and " * 1000), (2, items[7][1]), (3, "question7")),
        frame(ITEMS_SCHEMA, *items),
    )


def test_edge_case_rows_and_items(corpus, frame):
    items = [
        (1, None),
        (2, "?!"),
        (3, "one"),
        (3, "one"),
        (None, "no id"),
        (10, "repeated row"),
        (9, "a repeated"),
    ]
    assert_matches_reference(
        corpus(*EDGE_CASE_ROWS),
        frame(ITEMS_SCHEMA, *items, (4, random_text(60_000, 1)[-300:])),
    )


def test_empty_tables(corpus, frame):
    assert_matches_reference(corpus(), frame(ITEMS_SCHEMA, (1, "one")))
    assert_matches_reference(corpus((1, "one")), frame(ITEMS_SCHEMA))


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(BENCHMARK_OVERLAP_SQL, corpus_dir)
    assert any(contaminated for *_, contaminated in expected)
    assert sort_rows(benchmark_overlap(spark, corpus_dir).collect()) == expected
