"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is stored as a trie. On a mismatch, a node's failure link points to the suffix that remains after
popping the longest matching pieces, and the node stores the number of pieces popped. Each byte is read only once.
See Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece Tokenization" (2021).
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.texts import (
    build_alphabet,
    blocks,
    select_id_and_text,
    get_word_bytes,
    split_words,
    segment_sums,
)
from forecourt.llm.vocabulary import WordPieces

# Trie edges keyed by ``node << 8 | byte``, each node's failure link, and the number of pieces popped by that link.
Automaton = tuple[dict[int, int], list[int], list[int]]

_WORD_START, _PIECE_START, _DEAD_END = 0, 1, -1
_WORDS_AND_PUNCTUATION = build_alphabet(rb"[0-9A-Za-z\x80-\xFF]", singles=rb"[!-~]")
_WORD_CACHE_SIZE = 1 << 18


def count_tokens(docs: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown``, without a shuffle.

    Words are split on ASCII whitespace and control characters, and each ASCII punctuation mark is a separate word.
    Words of any length are tokenized left to right, longest match first. A word that cannot be tokenized counts as
    one unknown token. Null and empty texts have zero counts. Every input row yields an output row, regardless of id.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_cached = lru_cache(_WORD_CACHE_SIZE)(
            partial(count_pieces, automaton.value)
        )
        for block in blocks(batches, 1 << 22):
            words = split_words(block["text"], _WORDS_AND_PUNCTUATION)
            dict_array = get_word_bytes(
                words, np.arange(len(words.starts))
            ).dictionary_encode()
            counts = np.fromiter(
                map(count_cached, dict_array.dictionary.to_numpy(False)), np.int32
            )[dict_array.indices.to_numpy()]
            unknown_counts = segment_sums(counts == 0, words.bounds)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "n_tokens": segment_sums(counts, words.bounds) + unknown_counts,
                    "n_unknown": unknown_counts,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )


def build_automaton(vocabulary: WordPieces) -> Automaton:
    """Build the trie, then compute each node's failure link and pop count in breadth-first order."""
    edges = {}
    children = defaultdict(list)
    terminal_nodes = set()
    for root, pieces in (
        (_WORD_START, vocabulary.initial),
        (_PIECE_START, vocabulary.continuing),
    ):
        for piece in pieces:
            node = root
            for byte in piece:
                if node << 8 | byte not in edges:
                    edges[node << 8 | byte] = len(edges) + 2
                    children[node].append(byte)
                node = edges[node << 8 | byte]
            terminal_nodes.add(node)

    failure_links = [_DEAD_END] * (len(edges) + 2)
    pop_counts = [0] * (len(edges) + 2)
    queue = deque([_WORD_START, _PIECE_START])
    while queue:
        parent = queue.popleft()
        for byte in children[parent]:
            node = edges[parent << 8 | byte]
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _PIECE_START, 1
                continue
            fallback = failure_links[parent]
            count = pop_counts[parent]
            while fallback != _DEAD_END and fallback << 8 | byte not in edges:
                fallback, count = failure_links[fallback], count + pop_counts[fallback]
            if fallback != _DEAD_END:
                failure_links[node], pop_counts[node] = (
                    edges[fallback << 8 | byte],
                    count,
                )
    return edges, failure_links, pop_counts


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """Return the number of longest-match pieces in a word, or 0 if it cannot be fully tokenized."""
    edges, failure_links, pop_counts = automaton
    node, count = _WORD_START, 0
    for byte in word:
        while (next_node := edges.get(node << 8 | byte)) is None:
            if node == _DEAD_END:
                return 0
            node, count = failure_links[node], count + pop_counts[node]
        node = next_node
    while node not in (_PIECE_START, _DEAD_END):
        node, count = failure_links[node], count + pop_counts[node]
    return count if node == _PIECE_START else 0
