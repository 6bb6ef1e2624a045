"""Tests for vectorized word splitting and hashing against a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.sampling import bounded_sample, clean_labels
from forecourt.llm.texts import (
    NOT_WHITE_SPACE,
    blocks,
    select_id_and_text,
    get_word_bytes,
    split_words,
    word_hashes,
)

TEXTS = st.lists(st.text("aab \n\x00é😀", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_match_regex_and_hash_by_content(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:], NOT_WHITE_SPACE)
    expected = [re.findall(rb"[^ \n]+", text.encode()) for text in texts]
    actual = get_word_bytes(words, np.arange(len(words.starts))).to_pylist()
    assert actual == [word for doc_words in expected for word in doc_words]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    hashes = word_hashes(words).tolist()
    assert (
        len(set(actual))
        == len(set(hashes))
        == len(set(zip(actual, hashes, strict=True)))
    )


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None, database=None)
def test_blocks_contain_each_row_exactly_once(texts, block_size):
    batch = pa.record_batch({"text": texts})
    assert [
        text
        for block in blocks([batch, batch[:0]], block_size)
        for text in block["text"].to_pylist()
    ] == texts


def test_invalid_utf8_is_replaced(spark):
    # The input is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert select_id_and_text(docs).toArrow()["text"].to_pylist() == ["a\ufffdb"]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids = spark.range(5000).toDF("doc_id")
    sample = bounded_sample(ids, 50).collect()
    assert len(sample) == 50
    assert (
        sample
        == bounded_sample(ids.repartition(7), 50).collect()
        != bounded_sample(ids, 50, seed=1).collect()
    )


def test_clean_labels_drops_duplicate_conflicting_and_invalid_labels(frame):
    labels = frame(
        "doc_id long, toxic int",
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
    )
    assert sorted(clean_labels(labels, "toxic").collect()) == [(1, 1), (5, 0)]
