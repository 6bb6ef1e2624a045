"""Near-duplicate clustering using an inverted index on MinHash signature coordinates.

1. Index each document under every (coordinate, value) of its signature. Identical shingle sets are indexed once.
2. Apply prefix filtering. A candidate pair must collide in T coordinates, so each document can skip its T - 1 longest
   posting lists: a pair with enough collisions still shares a list in the remaining prefix. This removes most
   boilerplate and every document whose prefix is unique. See Li, Lu and Lu, "Efficient merging and filtering
   algorithms for approximate string searches" (2008).
3. Select the most central document of each prefix list as its hub, and merge lists with the same hub into a
   neighbourhood. A near-duplicate group is then compared once or twice instead of once per coordinate.
4. Within a neighbourhood, count collisions over all coordinates, including the skipped ones, and verify pairs with
   at least T against their full shingle sets. Each task emits only enough edges to connect its documents.
5. Split large neighbourhoods into blocks and replicate the hub to each. Documents connected to the hub need no
   further comparison with one another; the rest are unmatched and flagged in the ``stray`` column.
6. Count shingles across the neighbourhood to prune unmatched documents with too much unique text to match any
   member. Compare the remaining ones with every block, so no edge is lost.

Candidate pairs are never materialized as rows. Cost is linear for duplicate groups of any size, their corrupted
copies, and documents that share a common passage. It is superlinear, with bounded task sizes, only for unmatched
documents that consist almost entirely of shared text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import union_all
from forecourt.llm.minhash import MinHasher, SimilarityConfig
from forecourt.llm.sieve import might_be_in
from forecourt.llm.texts import blocks, select_id_and_text, mix64
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize

# When sizing blocks, a document counts as one extra slot per this many shingles.
_SHINGLES_PER_PLACE = 1024
# Target shard size for counting a neighbourhood's shingles (about 8 MB).
_SHINGLES_PER_SHARD = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: int = 256,
    sieve: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on ASCII whitespace, and A to Z are lowercased. The component id is the smallest id in the
    connected component, and the document with that id is kept. ``block_size`` is the approximate number of short
    documents compared at once. ``sieve`` prefilters with bitmaps of the candidates, so that few other signatures,
    postings and texts are shuffled. Neither option affects the result.

    A text that is null or has no words has no shingles and matches nothing. Every input row appears in the output.
    Rows that share an id form one node with all their edges. A row with a null id has a null component and is kept.
    """
    hasher = MinHasher(similarity)
    texts = select_id_and_text(docs)
    sketches = materialize(_compute_sketches(texts, hasher))
    linkable = sketches.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    duplicate_digests = (
        linkable.groupBy("digest")
        .agg(F.min("doc_id").alias("root"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    with_roots = lookup_join(
        linkable.select("doc_id", "digest"), duplicate_digests, "digest", ["root"]
    )
    exact_duplicates = materialize(with_roots.where("doc_id > root"))
    maybe_duplicate = might_be_in(exact_duplicates, "doc_id") if sieve else F.lit(True)
    verified_unique = linkable.where(maybe_duplicate).join(
        exact_duplicates, ["doc_id", "digest"], "left_anti"
    )
    deduplicated = verified_unique.unionByName(linkable.where(~maybe_duplicate))

    prefixes = materialize(
        _prefix_postings(deduplicated, linkable, hasher.min_collisions, sieve)
    )
    members = materialize(_candidate_neighbourhoods(prefixes))
    if sieve:
        texts = texts.where(might_be_in(members, "doc_id"))
    block_links = materialize(_link_within_blocks(members, texts, hasher, block_size))
    remaining_members = materialize(
        _prune_unlinkable_members(block_links.where("blocks > 1"), hasher)
    )
    edge_dfs = [
        exact_duplicates,
        block_links,
        _link_strays(remaining_members, hasher, block_size),
    ]
    edges = union_all(
        df.select(F.col("doc_id").alias("node"), F.col("root").alias("neighbour"))
        for df in edge_dfs
    )

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return (
        lookup_join(sketches, components, "doc_id")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each document's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingle_sets = list(hasher.shingle_sets(block["text"]))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [
                        hasher.signature(shingles) for shingles in shingle_sets
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, signature array<long>",
    )


def _prefix_postings(
    deduplicated: DataFrame, all_sketches: DataFrame, min_collisions: int, sieve: bool
) -> DataFrame:
    """Return each deduplicated document's shared postings, excluding its ``min_collisions`` - 1 longest lists.

    Any consistent ordering of the lists works, so their lengths are taken from ``all_sketches`` to avoid a join.
    """
    posting = F.explode("signature").alias("posting")
    shared_lists = (
        all_sketches.select(posting).groupBy("posting").count().where("count > 1")
    )
    postings = deduplicated.select("doc_id", "n_shingles", posting)
    if sieve:
        shared_lists = materialize(shared_lists)
        postings = postings.where(might_be_in(shared_lists, "posting"))
    shortest_first = F.sort_array(F.collect_set(F.struct("count", "posting")))
    return (
        lookup_join(postings, shared_lists, "posting")
        .where(F.isnotnull("count"))
        .groupBy("doc_id", "n_shingles")
        .agg(shortest_first.alias("lists"), F.sum("count").alias("centrality"))
        .where(F.size("lists") >= min_collisions)
        .withColumn(
            "posting",
            F.explode(
                F.slice("lists.posting", 1, F.size("lists") - min_collisions + 1)
            ),
        )
        .drop("lists")
    )


def _candidate_neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """Return one row per document and ``hub`` for the prefix lists that contain multiple documents."""
    hubs = (
        prefixes.groupBy("posting")
        .agg(
            F.max(F.struct("centrality", "doc_id")).doc_id.alias("hub"),
            F.count("*").alias("length"),
        )
        .where("length > 1")
    )
    return (
        lookup_join(prefixes, hubs, "posting")
        .where("length > 1")
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )


def _link_within_blocks(
    members: DataFrame, texts: DataFrame, hasher: MinHasher, block_size: int
) -> DataFrame:
    """Assign each member its group's ``root`` within its block, and set ``stray`` if it is not connected to the hub.

    Members of split neighbourhoods retain their text to avoid joining the corpus again.
    """

    def link_block(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        shingle_sets = _shingle_sets(block, hasher)
        roots = _min_id_per_group(ids, hasher.link(shingle_sets, np.arange(len(block))))
        updated_columns = {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "text": (
                block["text"]
                if block["blocks"][0].as_py() > 1
                else pa.nulls(len(block), block["text"].type)
            ),
            "root": roots,
            "stray": roots != roots[np.argmax(ids == block["hub"][0].as_py())],
        }
        return pa.table(
            dict(zip(block.column_names, block.columns, strict=True)) | updated_columns
        )

    sized = lookup_join(
        members,
        members.groupBy("hub").agg(_blocks_needed(block_size).alias("blocks")),
        "hub",
    )
    block_ids = F.when(
        F.col("doc_id") == F.col("hub"), _all_buckets("blocks")
    ).otherwise(F.array(_hash_bucket("blocks")))
    assigned = sized.withColumn("block", F.explode(block_ids)).join(texts, "doc_id")
    schema = assigned.withColumns(
        {"root": F.col("doc_id"), "stray": F.lit(True)}
    ).schema.toNullable()
    return assigned.groupBy("hub", "block").applyInArrow(link_block, schema)


def _prune_unlinkable_members(members: DataFrame, hasher: MinHasher) -> DataFrame:
    """Keep neighbourhoods with unmatched members, dropping unmatched members that cannot meet the similarity threshold.

    Shingles unique to one member count towards every union and no intersection. An unmatched member's similarity is
    therefore bounded by its similarity to the smallest member, assuming that member contains all its shared shingles.

    Each batch emits one list of distinct shingles per shard, with an owner tag for those unique to an unmatched member.
    """

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingle_sets, hubs = (
                list(hasher.shingle_sets(block["text"])),
                block["hub"].to_numpy(),
            )
            row_idx = np.repeat(
                np.arange(len(shingle_sets)),
                [len(shingles) for shingles in shingle_sets],
            )
            if not len(row_idx):
                continue
            keys = np.concatenate(shingle_sets) ^ mix64(hubs.view(np.uint64))[row_idx]
            keys, first_idx, doc_counts = np.unique(
                keys.view(np.int64), return_index=True, return_counts=True
            )
            owners = block["tag"].take(
                pa.array(row_idx[first_idx], mask=doc_counts > 1)
            )
            shard_keys = np.stack(
                [
                    hubs[row_idx[first_idx]],
                    keys % block["shards"].to_numpy()[row_idx[first_idx]],
                ]
            )
            order = np.lexsort(shard_keys)
            starts = np.flatnonzero(
                np.append(True, np.diff(shard_keys[:, order]).any(axis=0))
            )
            offsets = np.append(starts, len(order)).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values.take(order))
                for values in (keys, owners)
            )
            yield pa.record_batch(
                [*shard_keys[:, order[starts]], *list_arrays],
                ["hub", "shard", "shingles", "owners"],
            )

    def count_unique_shingles(shard: pa.Table) -> pa.Table:
        shingles = pc.list_flatten(shard["shingles"]).to_numpy()
        _, first_idx, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        owners = (
            pc.list_flatten(shard["owners"]).take(first_idx[counts == 1]).drop_null()
        )
        return pa.table(
            list(np.unique(owners.to_numpy(), return_counts=True)), ["tag", "own"]
        )

    hub_stats = members.groupBy("hub").agg(
        F.min("n_shingles").alias("smallest"),
        F.bool_or("stray").alias("has_strays"),
        F.ceil(F.sum("n_shingles") / _SHINGLES_PER_SHARD).alias("shards"),
    )
    # Tag only unmatched members. The hash includes the text because rows that share an id are evaluated separately.
    tag = F.when(F.col("stray"), F.xxhash64("hub", "doc_id", "text"))
    tagged = (
        lookup_join(members, materialize(hub_stats), "hub")
        .where("has_strays")
        .withColumn("tag", tag)
    )
    unique_counts = (
        tagged.select("hub", "shards", "tag", "text")
        .mapInArrow(
            shard_shingles,
            "hub long, shard long, shingles array<long>, owners array<long>",
        )
        .groupBy("hub", "shard")
        .applyInArrow(count_unique_shingles, "tag long, own long")
        .groupBy("tag")
        .agg(F.sum("own").alias("own"))
    )
    n_unique = F.zeroifnull("own")
    n_shared = F.col("n_shingles") - F.zeroifnull("own")
    can_meet_threshold = 100 * n_shared >= hasher.similarity.percent * (
        n_unique + F.greatest(n_shared, "smallest")
    )
    candidates = (
        tagged.where("stray")
        .join(unique_counts, "tag", "left")
        .where(can_meet_threshold)
    )
    return candidates.select(*members.columns).unionByName(
        tagged.where("NOT stray").select(*members.columns)
    )


def _link_strays(members: DataFrame, hasher: MinHasher, block_size: int) -> DataFrame:
    """Compare batches of unmatched members with every block in their neighbourhood; return each match's ``root``."""

    def link_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        probe_idx = np.flatnonzero(tile["probe"].to_numpy())
        roots = _min_id_per_group(
            ids, hasher.link(_shingle_sets(tile, hasher), probe_idx)
        )
        return pa.table({"doc_id": ids, "root": roots}).filter(ids != roots)

    batch_counts = (
        members.where("stray")
        .groupBy("hub")
        .agg(_blocks_needed(block_size).alias("batches"))
    )
    sized = lookup_join(members, materialize(batch_counts), "hub").where("batches > 0")
    probes = sized.where("stray").withColumns(
        {"batch": _hash_bucket("batches"), "probe": F.lit(True)}
    )
    tiles = probes.withColumn("block", F.explode(_all_buckets("blocks"))).unionByName(
        sized.withColumn("batch", F.explode(_all_buckets("batches"))).withColumn(
            "probe", F.lit(False)
        )
    )
    by_tile = tiles.select("hub", "batch", "block", "doc_id", "text", "probe").groupBy(
        "hub", "batch", "block"
    )
    return by_tile.applyInArrow(link_tile, "doc_id long, root long")


def _shingle_sets(rows: pa.Table, hasher: MinHasher) -> list[np.ndarray]:
    return [
        shingles
        for block in blocks(rows.to_batches())
        for shingles in hasher.shingle_sets(block["text"])
    ]


def _min_id_per_group(ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the smallest id in each row's group."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, groups, ids)
    return min_ids[groups]


def _blocks_needed(block_size: int) -> Column:
    return F.ceil(
        F.sum(F.col("n_shingles") + _SHINGLES_PER_PLACE)
        / (block_size * _SHINGLES_PER_PLACE)
    )


def _hash_bucket(bucket_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(bucket_count_col))


def _all_buckets(bucket_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(bucket_count_col) - 1)
