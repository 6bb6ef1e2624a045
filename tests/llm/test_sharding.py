"""Tests for weighted hierarchical sharding and slot assignment within shards."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from forecourt.llm.queries import shard_manifest
from forecourt.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_topology,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, sort_rows

NUM_KEYS = 60_000


def moves(spark, before, after):
    """Count the keys for each (old shard, new shard) pair across two topologies."""
    pairs = spark.range(NUM_KEYS).groupBy(
        shard_for_key("id", before).alias("old"),
        shard_for_key("id", after).alias("new"),
    )
    return {(old, new): count for old, new, count in pairs.count().collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distribution_is_proportional_to_weight_and_independent_of_shard_order(spark):
    shards = [
        replace(shard, weight=shard.number % 4) for shard in build_uniform_topology(27)
    ]
    key_counts = moves(spark, shards, shards[::-1])
    total_weight = sum(shard.weight for shard in shards)
    assert all(old == new for old, new in key_counts)
    for shard in shards:
        assert key_counts.get((shard.number,) * 2, 0) == pytest.approx(
            NUM_KEYS * shard.weight / total_weight, rel=0.1
        )


def test_adding_region_moves_keys_only_to_new_region(spark):
    key_counts = moves(spark, build_uniform_topology(40), build_uniform_topology(41))
    moved = {
        (old, new): count for (old, new), count in key_counts.items() if old != new
    }
    assert {new for _, new in moved} == {40}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 41, rel=0.1)


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    topology = build_uniform_topology(60)
    reweighted = [
        replace(topology[0], weight=0.5),
        replace(topology[1], weight=1.5),
        *topology[2:],
    ]
    assert all(
        max(old, new) < 5 and (old == 0 or new == 1)
        for old, new in moves(spark, topology, reweighted)
        if old != new
    )
    for old, new in moves(
        spark, topology, [replace(topology[0], weight=3), *topology[1:]]
    ):
        subtree_size = next(
            (size for size in (20, 5, 1) if old // size != new // size), None
        )
        assert subtree_size is None or new // subtree_size == 0


def test_edge_case_rows_preserve_columns_and_get_contiguous_slots(corpus):
    actual = assign_shards(corpus(*EDGE_CASE_ROWS), build_uniform_topology(3)).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(EDGE_CASE_ROWS)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    assert all(
        row[name] == name
        for row in actual
        for name in CONFLICTING_COLUMNS
        if name not in ("shard", "slot")
    )
    assert_contiguous_slots(actual)
    assert assign_shards(corpus(), build_uniform_topology(3)).collect() == []


def test_hot_key_slots_are_stable_after_repartition_and_write(
    spark, corpus, configure, tmp_path
):
    docs = corpus(*((n, "hot" if n % 3 else f"text {n}") for n in range(900))).select(
        "doc_id", "text"
    )
    baseline = assign_shards(docs, build_uniform_topology(7), key="text").collect()
    assert_contiguous_slots(baseline)
    configure({"spark.sql.shuffle.partitions": "19"})
    write_shards(
        assign_shards(docs.repartition(5), build_uniform_topology(7), key="text"),
        str(tmp_path / "shards"),
    )
    stored = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard", "slot"
    )
    assert sorted(stored.collect()) == sorted(baseline)


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b"), Shard(0, "a", "c")]]
)
def test_rejects_invalid_topologies(shards):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", shards)


def test_shard_manifest_on_sample_corpus(spark, corpus_dir):
    manifest = shard_manifest(spark, corpus_dir).collect()
    assert_contiguous_slots(manifest)
    assert set(Counter(row.doc_id for row in manifest).values()) == {1}
    assert {row.shard for row in manifest} == set(range(40))
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {40}
