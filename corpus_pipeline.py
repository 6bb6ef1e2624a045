"""Pipeline that turns raw documents into packed training sequences.

Removes toxic, near-duplicate and benchmark-contaminated documents, masks secrets, and packs the remaining text.
Each stage is written to Parquet before the next one reads it, so executor loss never recomputes an earlier stage.
All stages except the last preserve their input columns. Null or empty text passes every filter.

Stages materialize their filter decisions before applying them, so Spark has size statistics for the join and
shuffles the document text at most once.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.near_duplicates import find_near_duplicate_groups
from forecourt.llm.packing import pack_pieces
from forecourt.llm.queries import checksummed_pieces, read_table, toxicity_model
from forecourt.llm.secrets import find_secrets, masked
from forecourt.llm.toxicity import score_toxicity
from forecourt.operators.joins import lookup_join, orphans
from forecourt.session import build_session
from forecourt.storage.scratch import materialize, staged
from forecourt.storage.table import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``.

    If there are no labels, all documents are kept.
    """
    return (
        score_toxicity(_wrap_rows(docs), toxicity_model(spark, sf_dir))
        .where("score < 0.5")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    Rows with the same id and text are reduced to one. Rows with a null id are all kept.
    """
    id_counts = find_near_duplicate_groups(docs).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.where("NOT kept OR count > 1"))
    repeated_docs = _wrap_rows(docs).join(
        materialize(duplicate_ids.where("kept")), "doc_id", "left_semi"
    )
    unique_docs = orphans(_wrap_rows(docs), duplicate_ids, "doc_id")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"])).select(
        "row.*"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a text window with the benchmark in ``sf_dir``.

    Rows with the same id, including a null id, are kept or dropped together.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids = materialize(
        contamination.where("contaminated").select("doc_id", "contaminated").distinct()
    )
    flagged_docs = lookup_join(
        _wrap_rows(docs), contaminated_ids, "doc_id", match_nulls=True
    )
    return flagged_docs.where("contaminated IS NULL").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` where the text changed. No rows are dropped."""
    masked_docs = find_secrets(_wrap_rows(docs)).withColumn("text", masked())
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        ),
    }
    return masked_docs.select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a sequence of at most 2,048 tokens."""
    # Chunks include their token ids, so a pool of this size holds at most 40 MB.
    return pack_pieces(checksummed_pieces(docs), pool_size=5_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is deleted from scratch space as soon as the next stage is materialized.
    """
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def run_resumably(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage as a table in ``stages_dir`` and skip stages that already completed.

    A stage is rerun if the source path differs or the previous stage was rerun. Changes to files in the source
    directory are not detected, so use a separate ``stages_dir`` for each version of a corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    lineage = {"source": sf_dir}
    for name, stage in STAGES:
        table = Table(spark, f"{stages_dir}/{name}")
        if table.version().notes != lineage:
            table.replace(stage(spark, docs, sf_dir), lineage)
        docs = table.read()
        lineage = lineage | {name: table.version().number}
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the result to Parquet."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--stages",
        help="a folder that keeps every stage, so that a job that has died can carry on",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    packed = (
        run_resumably(spark, args.source, args.stages)
        if args.stages
        else run(spark, args.source)
    )
    packed.write.parquet(args.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all columns in a ``row`` struct to avoid collisions with operator output."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
