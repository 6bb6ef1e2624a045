"""Deterministic, size-bounded sampling for model training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the test fold, one of ``n_folds`` hash-based folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0 or 1 ``label`` per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    typed = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    return (
        typed.where(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``doc_id`` hashes, regardless of row order or partitioning.

    The rows are counted first so that a map-side filter can drop all but about twice ``max_rows`` before the sort.
    """
    id_hash = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_HASH_RANGE))
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    return (
        df.where(id_hash < int(fraction * _HASH_RANGE)).orderBy(id_hash).limit(max_rows)
    )
