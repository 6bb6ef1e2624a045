"""Tests for the longest-match automaton's token counts against full WordPiece tokenization."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from forecourt.llm.queries import TOKENIZER_FILE, read_table, word_piece_counts
from forecourt.llm.token_counts import build_automaton, count_pieces, count_tokens
from forecourt.llm.vocabulary import (
    WordPieces,
    read_word_pieces,
    resolve_vocabulary_path,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows

STRINGS = st.text("abc", min_size=1, max_size=5).map(str.encode)


def greedy_token_count(word, pieces):
    count = 0
    while word:
        candidates = pieces.continuing if count else pieces.initial
        match_length = next(
            (
                length
                for length in range(min(len(word), 200), 0, -1)
                if word[:length] in candidates
            ),
            0,
        )
        if not match_length:
            return 0
        word, count = word[match_length:], count + 1
    return count


def reference_counts(rows, pieces):
    for doc_id, text in rows:
        counts = [
            greedy_token_count(word, pieces)
            for word in re.findall(
                rb"[0-9A-Za-z\x80-\xFF]+|[!-~]", (text or "").encode()
            )
        ]
        yield doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)


@given(
    st.frozensets(STRINGS, max_size=15),
    st.frozensets(STRINGS, max_size=15),
    st.lists(STRINGS, min_size=1),
)
@settings(deadline=None, database=None, max_examples=500)
def test_automaton_counts_match_greedy_reference(initial, continuing, parts):
    pieces = WordPieces(initial | {parts[0]}, continuing | {b"a", b"b"})
    automaton = build_automaton(pieces)
    for word in [*parts, *continuing, b"".join(parts)]:
        assert count_pieces(automaton, word) == greedy_token_count(word, pieces)


def test_counts_match_wordpiece_tokenizer(corpus, tmp_path):
    vocabulary = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é", "##é"]
    tokenizer = Tokenizer(
        WordPiece({piece: n for n, piece in enumerate(vocabulary)}, unk_token="[UNK]")
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary) + "\n", encoding="utf-8")
    pieces = read_word_pieces(tmp_path / "vocab.txt")
    assert pieces == read_word_pieces(tmp_path / "tokenizer.json")
    words = ["abcdz", "abcd", "abcdx", "abcdy", "ééb", "è", "b"]
    actual = count_tokens(corpus(*enumerate(words)), pieces).orderBy("doc_id").collect()
    assert (
        [row.n_tokens for row in actual]
        == [len(tokenizer.encode(word)) for word in words]
        == [4, 1, 1, 3, 3, 1, 1]
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="neither"):
        read_word_pieces(resolve_vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, ()], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(corpus, rows):
    pieces = WordPieces(
        frozenset([b"w", b"z", b"one", b","]),
        frozenset([b"zz", *(b"%d" % n for n in range(40))]),
    )
    assert sort_rows(count_tokens(corpus(*rows), pieces).collect()) == sort_rows(
        reference_counts(rows, pieces)
    )


def test_counts_match_reference_on_sample_corpus(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    actual = sorted(word_piece_counts(spark, corpus_dir).collect())
    assert actual == sorted(
        reference_counts(
            rows, read_word_pieces(resolve_vocabulary_path(TOKENIZER_FILE))
        )
    )
    assert not any(row.n_unknown for row in actual)
