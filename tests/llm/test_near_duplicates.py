"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from forecourt.llm import near_duplicates
from forecourt.llm.minhash import MinHasher, SimilarityConfig
from forecourt.llm.near_duplicates import find_near_duplicate_groups
from forecourt.llm.queries import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, random_text, with_edits


def reference_shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def reference_groups(rows):
    shingle_sets = [reference_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles if rows[row_index][0] is not None else ():
            inverted_index[shingle].append(row_index)
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[rows[a][0]] | groups[rows[b][0]]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (key, len(shingle_set), min(groups[key]), key == min(groups[key]))
        for (key, _), shingle_set in zip(rows, shingle_sets, strict=True)
    ]


def assert_matches_reference(docs, **options):
    """Assert that the groups match the pairwise reference, and return the number of documents marked as duplicates."""
    expected = reference_groups(docs.select("doc_id", "text").collect())
    assert sort_rows(
        find_near_duplicate_groups(docs, **options).collect()
    ) == sort_rows(expected)
    return sum(not is_representative for *_, is_representative in expected)


def test_links_pairs_at_threshold_but_not_below(corpus):
    rows = []
    for seed in range(0, 400, 2):
        words = random_text(104, seed).split()
        rows += [
            (seed, " ".join(words)),
            (seed + 1, "\n".join(words[: 79 - seed % 4 // 2]).upper()),
        ]
    assert assert_matches_reference(corpus(*rows)) == 100


@pytest.mark.parametrize("block_size", [8, 256])
def test_large_cluster_near_threshold_and_long_transitive_chain(corpus, block_size):
    base = random_text(120, 1)
    long_text = random_text(700, 2).split()
    cluster = [(n, with_edits(base, n % 6, n)) for n in range(240)]
    chain = [(1000 - n, " ".join(long_text[10 * n : 10 * n + 100])) for n in range(60)]
    assert (
        150
        < assert_matches_reference(corpus(*cluster, *chain), block_size=block_size)
        < 290
    )


def test_links_unmatched_docs_across_blocks(corpus):
    # Documents contain only shared passages, so near-duplicates co-occur only in long posting lists with dissimilar hubs.
    passages = [random_text(60, seed) for seed in range(9)]
    texts = [" ".join(selected) for selected in combinations(passages, 3)]
    reordered = [" ".join(reversed(selected)) for selected in combinations(passages, 3)]
    assert assert_matches_reference(
        corpus(*enumerate(texts + reordered)), block_size=4
    ) == len(texts)


def test_prunes_docs_that_only_share_a_passage_before_pairwise_comparison(
    corpus, monkeypatch
):
    probe_ids = set()
    original_link = near_duplicates._link_strays

    def link_spy(members, *args):
        probe_ids.update(row.doc_id for row in members.where("stray").collect())
        return original_link(members, *args)

    monkeypatch.setattr(near_duplicates, "_link_strays", link_spy)
    rows = [(n, f"{random_text(100, 999)} {random_text(30, n)}") for n in range(150)]
    assert (
        assert_matches_reference(
            corpus(*rows, *((200 + n, f"{text} more") for n, text in rows[:3])),
            block_size=8,
        )
        == 3
    )
    assert probe_ids and probe_ids <= {0, 1, 2, 200, 201, 202}


@pytest.mark.parametrize("shard_size", [1000, 1 << 19])
def test_pruning_counts_shingles_without_exploding_rows(frame, monkeypatch, shard_size):
    texts = [f"{random_text(100, 999)} {random_text(30, n)}" for n in range(150)]
    rows = [
        (7, n, len(reference_shingles(text)), text, True)
        for n, text in enumerate([*texts, f"{texts[0]} more"])
    ]
    members = frame(
        "hub long, doc_id long, n_shingles long, text string, stray boolean", *rows
    ).coalesce(3)
    output_dfs = []
    map_in_arrow = type(members).mapInArrow

    def map_in_arrow_spy(*args):
        output_dfs.append(map_in_arrow(*args))
        return output_dfs[-1]

    monkeypatch.setattr(type(members), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(near_duplicates, "_SHINGLES_PER_SHARD", shard_size)
    remaining = near_duplicates._prune_unlinkable_members(
        members, MinHasher(SimilarityConfig())
    )
    assert sorted(row.doc_id for row in remaining.collect()) == [0, 150]
    assert 0 < sum(df.count() for df in output_dfs) < len(rows)


def test_edge_case_rows(corpus):
    duplicates = [
        (20, "ONE"),
        (21, "two  texts"),
        (22, "no id at all"),
        (23, ""),
        (24, random_text(59_000, seed=1)),
    ]
    assert assert_matches_reference(corpus(*EDGE_CASE_ROWS, *duplicates)) == 3
    assert assert_matches_reference(corpus()) == 0


def test_sample_corpus_matches_reference(spark, corpus_dir):
    assert assert_matches_reference(read_table(spark, corpus_dir, "documents")) > 73


def test_prefilter_drops_most_unique_postings_before_join(corpus, monkeypatch):
    row_counts = []
    lookup_join = near_duplicates.lookup_join

    def lookup_join_spy(df, lookup, on, *args):
        if on == "posting":
            row_counts.append(df.count())
        return lookup_join(df, lookup, on, *args)

    monkeypatch.setattr(near_duplicates, "lookup_join", lookup_join_spy)
    rows = [(n, random_text(100, n)) for n in range(100)]
    assert (
        assert_matches_reference(
            corpus(*rows, (200, rows[0][1]), (201, f"{rows[1][1]} more")), sieve=True
        )
        == 2
    )
    assert max(row_counts) < 10 * SimilarityConfig().coordinates


def test_collision_threshold_depends_on_miss_rate():
    assert (
        SimilarityConfig(miss_rate=1e-9).min_collisions()
        < SimilarityConfig().min_collisions()
        < 48
    )
    assert SimilarityConfig(percent=100).min_collisions() == 64
    with pytest.raises(ValueError, match="miss rate"):
        SimilarityConfig(coordinates=4)
