"""Connected components: group ids that are linked directly or transitively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize


def edges_by_shared_value(
    df: DataFrame, node_col: str, match_cols: Sequence[str]
) -> DataFrame:
    """Build ``(node, neighbour)`` edges that connect all ids with equal, non-null ``match_cols``.

    Each id is linked to the smallest id in its group, so n ids produce n - 1 edges rather than all pairs.
    ``df`` is scanned twice and should be materialized.
    """
    min_ids_df = (
        df.groupBy(*match_cols)
        .agg(F.min(node_col).alias("neighbour"), F.max(node_col).alias("_largest"))
        .where(F.col("neighbour") < F.col("_largest"))
    )
    joined_df = lookup_join(df, min_ids_df, match_cols, ["neighbour"])
    return joined_df.where(F.col(node_col) != F.col("neighbour")).select(
        F.col(node_col).alias("node"), "neighbour"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` (its smallest id) and component ``size`` for each node linked to another node.

    The graph is contracted until no edges remain: each node merges into the minimum node of its
    neighbourhood, under an ordering that changes every two passes. Each pass roughly halves a path, so the
    number of passes is logarithmic, and fully contracted components are excluded from later passes. See Bögeholz,
    Brand and Todor, "In-database connected component analysis" (2020).
    """
    edges_df = _deduplicate_edges(edges_df)
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mapping_df = materialize(_merge_targets(edges_df, pass_number=len(mappings)))
        mappings.append(mapping_df)
        edges_df = _deduplicate_edges(
            _relabel(_relabel(edges_df, mapping_df, "node"), mapping_df, "neighbour")
        )

    labels_df = mappings.pop()
    while mappings:
        labels_df = _relabel(mappings.pop(), labels_df, "label")
    labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels_df, components_df, "label").drop("label")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then materialize the result to truncate the lineage of earlier passes."""
    endpoints = ("node", "neighbour")
    normalized_df = edges_df.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    )
    return materialize(
        normalized_df.where(F.col("node") != F.col("neighbour")).distinct()
    )


def _merge_targets(edges_df: DataFrame, pass_number: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours under this pass's ordering."""

    def sort_key(col_name: str) -> Column:
        # Two passes with the same ordering collapse any star graph. Start with the natural id order, because
        # edges usually point to the smallest id in a group.
        return (
            F.col(col_name)
            if pass_number < 2
            else F.xxhash64(col_name, F.lit(pass_number // 2))
        )

    min_endpoint = F.when(
        sort_key("node") <= sort_key("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    candidates_df = edges_df.select(
        min_endpoint.alias("label"),
        F.explode(F.array("node", "neighbour")).alias("node"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("label", sort_key("label")).alias("label")
    )


def _relabel(df: DataFrame, labels_df: DataFrame, id_col: str) -> DataFrame:
    """Replace the ids in ``id_col`` with their labels, leaving unmatched ids unchanged."""
    mapping_df = labels_df.select(
        F.col("node").alias(id_col), F.col("label").alias("_new")
    )
    return (
        lookup_join(df, mapping_df, id_col)
        .withColumn(id_col, F.coalesce("_new", id_col))
        .drop("_new")
    )
