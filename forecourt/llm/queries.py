"""Queries that apply each operator, with production settings, to a folder of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.frames import from_records
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.near_duplicates import find_near_duplicate_groups
from forecourt.llm.packing import pack_pieces
from forecourt.llm.quality import co_train, extract_features, score_quality
from forecourt.llm.sampling import held_out, clean_labels
from forecourt.llm.secrets import STANDALONE_DETECTORS, find_secrets
from forecourt.llm.sharding import assign_shards, build_uniform_topology, shard_for_key
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.tokenizing import tokenize_into_pieces
from forecourt.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from forecourt.llm.url_filter import apply_url_rules
from forecourt.llm.vocabulary import read_word_pieces, resolve_vocabulary_path
from forecourt.storage.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 40
RECORD_HEADER_BYTES = 16
URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def checksummed_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Run `tokenize_into_pieces` with the production tokenizer and add the CRC-32 of each piece's token ids."""
    return tokenize_into_pieces(
        docs, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_folder)
    ).withColumn("ids_crc32", F.crc32("ids"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and add a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's per-view and combined scores and ``keep`` flag. Training excludes held-out labels."""
    features = materialize(extract_features(read_table(spark, folder, "documents")))
    labels = clean_labels(read_table(spark, folder, "labels"), "quality").where(
        ~held_out()
    )
    scores = score_quality(features, co_train(features, labels))
    return scores.withColumns({"keep": F.col("score") >= 0.5, "held_out": held_out()})


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score and predicted label from `toxicity_model`."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train on the toxic labels that are not held out. Non-toxic labels are used only to estimate the class prior."""
    labels = clean_labels(read_table(spark, folder, "labels"), "toxic").where(
        ~held_out()
    )
    prior = labels.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 10)
    ).first()[0]
    return train_toxicity(
        read_table(spark, folder, "documents"), labels.where("label = 1"), prior
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    word_pieces = read_word_pieces(
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_folder)
    )
    return count_tokens(read_table(spark, folder, "documents"), word_pieces)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's findings as ``kind:start:end``, with counts and a digest for the standalone detectors.

    Standalone findings span the whole match, so an assignment runs from its name to the end of its value.
    """
    standalone_kinds = [detector.kind for detector in STANDALONE_DETECTORS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, folder, "documents"), whole_matches=standalone_kinds
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in standalone_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*standalone_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    rules = from_records(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after scaling out by one.

    The 40 shards fill two regions. The added shard starts a third region, so rows move only to the new shard.
    """
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(records, build_uniform_topology(SHARDS))
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", build_uniform_topology(SHARDS + 1))
    )
