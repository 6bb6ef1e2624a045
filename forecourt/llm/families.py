"""Cluster near-duplicates so that each cluster counts as one document during model training.

Otherwise, a text duplicated a thousand times would count as a thousand independent observations of its words.
Clusters come from running `find_near_duplicate_groups` on all documents. Each match is verified on full shingle sets,
so texts that only share a passage are not merged.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.minhash import SimilarityConfig
from forecourt.llm.near_duplicates import find_near_duplicate_groups
from forecourt.llm.sieve import might_be_in
from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize

# Shorter signatures use less scratch space. The threshold and miss rate keep their defaults.
_SIMILARITY = SimilarityConfig(coordinates=32)


class DuplicateClusters(NamedTuple):
    """Cluster representatives (``heads``) and the keys of exact or near-duplicate rows (``surplus``).

    Each representative has a ``doc_id``, a ``key``, and its cluster's total (``rows``) and ``confirmed`` row counts.
    A document without duplicates forms a singleton cluster.
    """

    heads: DataFrame
    surplus: DataFrame

    def without_copies(self, texts_df: DataFrame) -> DataFrame:
        """Deduplicate to one ID and text per cluster representative. Only candidate duplicates are shuffled."""
        keyed_df = add_row_key(texts_df)
        is_candidate = might_be_in(self.surplus, "key")
        deduplicated_df = (
            keyed_df.where(is_candidate)
            .join(self.heads.select("key"), "key", "left_semi")
            .dropDuplicates(["key"])
        )
        return (
            keyed_df.where(~is_candidate)
            .unionByName(materialize(deduplicated_df))
            .drop("key")
        )

    def shares_of_originals(self) -> tuple[float, float]:
        """Return the fractions of confirmed rows and of all rows retained after deduplication; 0 for an empty set."""
        fractions = (
            F.try_divide(F.count_if(F.col(name) > 0), F.sum(name))
            for name in ("confirmed", "rows")
        )
        return tuple(fraction or 0.0 for fraction in self.heads.agg(*fractions).first())


def find_duplicate_clusters(
    texts_df: DataFrame, confirmed_df: DataFrame
) -> DuplicateClusters:
    """Group documents into near-duplicate clusters. Rows with duplicate or null IDs are evaluated individually.

    A cluster's representative is its smallest ID in ``confirmed_df``, falling back to its smallest ID overall.
    """
    keyed_df = add_row_key(texts_df)
    groups_df = find_near_duplicate_groups(
        keyed_df.select(F.col("key").alias("doc_id"), "text"), _SIMILARITY, sieve=True
    )
    near_duplicates_df = (
        groups_df.where("NOT kept")
        .select(F.col("doc_id").alias("key"), "component_id")
        .distinct()
    )
    confirmed_ids_df = confirmed_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("mark")
    ).distinct()
    counts_df = keyed_df.groupBy("doc_id", "key").count()
    members_df = materialize(
        lookup_join(
            lookup_join(counts_df, near_duplicates_df, "key"),
            confirmed_ids_df,
            "doc_id",
        )
    )
    clusters_df = members_df.groupBy(F.coalesce("component_id", "key")).agg(
        F.min(F.struct(F.isnull("mark"), F.isnull("doc_id"), "doc_id", "key")).alias(
            "head"
        ),
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("mark"), F.col("count")).otherwise(0)).alias("confirmed"),
    )
    representatives_df = materialize(
        clusters_df.select("head.doc_id", "head.key", "rows", "confirmed")
    )
    duplicate_keys_df = members_df.select("key").join(
        representatives_df.select("key"), "key", "left_anti"
    )
    return DuplicateClusters(
        representatives_df,
        materialize(
            duplicate_keys_df.union(members_df.where("count > 1").select("key"))
        ),
    )


def add_row_key(texts_df: DataFrame) -> DataFrame:
    """Add a ``key`` column containing the 64-bit hash of ``doc_id`` and ``text``."""
    return texts_df.withColumn("key", F.xxhash64("doc_id", "text"))
