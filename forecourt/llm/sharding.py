"""Assign rows to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level of the tree, every child is scored by a hash of the key and the child's path, scaled by its weight.
The highest score is selected, so children are chosen in proportion to their weights. Scores are independent of
siblings, so rows never move between two subtrees whose weights are unchanged, and adding a region only moves
rows into that region. Adding a shard to an existing rack increases the weight of that rack and its region, so some
rows also move to their other shards. See Weil, Brandt, Miller and Maltzahn, "CRUSH" (2006).
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import fsum, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.frames import ColumnOrName, as_column
from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology. Racks and regions sum their shards' weights; a shard with weight 0 gets no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_topology(
    num_shards: int, *, racks_per_region: int = 4, shards_per_rack: int = 5
) -> list[Shard]:
    """Build equally weighted shards numbered 0 to ``num_shards`` - 1, filling racks and regions in order."""
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: ColumnOrName, shards: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are hashed as strings, and null is treated as a regular key."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("Each shard needs a number of its own")
    if not all(0 <= shard.weight < inf for shard in shards) or not any(
        shard.weight for shard in shards
    ):
        raise ValueError(
            "Weights must be finite and not negative, and at least one must be positive"
        )

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(as_column(key).cast("string"), child.path), 11
            )
            + 1
        ) / 2.0**53
        return F.struct(
            (F.log(uniform) / child.weight).alias("draw"), child.below.alias("below")
        )

    schema = "int"
    for _ in _LEVELS:
        schema = f"array<struct<path: string, weight: double, below: {schema}>>"
    node = F.from_json(
        F.lit(
            json.dumps(
                _build_subtree([shard for shard in shards if shard.weight], _LEVELS)
            )
        ),
        schema,
    )
    for _ in _LEVELS:
        node = F.array_max(F.transform(node, score_child)).below
    return node


def assign_shards(
    docs: DataFrame, shards: Sequence[Shard], *, key: ColumnOrName = "doc_id"
) -> DataFrame:
    """Add each document's ``shard``, chosen by ``key``, and its ``slot``, a contiguous zero-based index in the shard.

    Slots are ordered by a hash of ``doc_id``, giving a deterministic pseudorandom order. To avoid sending a whole
    shard through one task, hash ranges are numbered independently and offset by the row count of preceding ranges.

    Rows with equal or null keys share a shard, and those with equal or null ids get adjacent slots in arbitrary
    order. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved. ``docs`` is read twice.
    """
    base_docs = docs.drop("shard", "slot")
    range_bits = int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    sharded_docs = base_docs.select(
        F.struct("*").alias("row"),
        shard_for_key(key, shards).alias("shard"),
        F.xxhash64("doc_id").alias("order"),
        F.shiftright(F.xxhash64("doc_id"), 64 - range_bits).alias("range"),
    )
    shard_window = Window.partitionBy("shard").orderBy("range")
    range_offsets = materialize(
        sharded_docs.groupBy("shard", "range")
        .count()
        .select(
            "shard",
            "range",
            (F.sum("count").over(shard_window) - F.col("count")).alias("first_slot"),
        )
    )
    range_window = Window.partitionBy("shard", "range").orderBy("order", "row.doc_id")
    return lookup_join(sharded_docs, range_offsets, ["shard", "range"]).select(
        "row.*",
        "shard",
        (F.col("first_slot") + F.row_number().over(range_window) - 1).alias("slot"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _build_subtree(
    shards: Sequence[Shard], levels: Sequence[str], parent_path: str = ""
) -> list[dict] | int:
    """Recursively build a node's children, or return the shard number at a leaf."""
    if not levels:
        return shards[0].number
    children = defaultdict(list)
    for shard in shards:
        children[f"{parent_path}/{getattr(shard, levels[0])}"].append(shard)
    return [
        {
            "path": path,
            "weight": fsum(shard.weight for shard in members),
            "below": _build_subtree(members, levels[1:], path),
        }
        for path, members in children.items()
    ]
