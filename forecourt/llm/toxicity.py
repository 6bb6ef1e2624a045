"""Train and apply a toxicity classifier using positive-unlabelled (PU) learning.

Moderators label toxic documents but not clean ones, and treating the rest of the corpus as negative would train the
classifier to miss the toxic documents in it. Instead, the risk estimate is corrected using the class prior.

The features are cue words: words that are far more frequent in the confirmed examples than in the whole corpus.
A text's score depends only on the square root of each cue's relative term frequency. A long text therefore scores
like a representative excerpt of it, and a single isolated cue is not enough to flag it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.families import find_duplicate_clusters, add_row_key
from forecourt.llm.learning import fit_positive_unlabelled, sigmoid
from forecourt.llm.risks import sparse_rows
from forecourt.llm.sampling import bounded_sample
from forecourt.llm.texts import (
    LETTERS_AND_DIGITS,
    blocks,
    distinct,
    select_id_and_text,
    split_words,
    sanitize_text,
    word_hashes,
)
from forecourt.storage.scratch import materialize

# Log-likelihood ratio threshold for a cue's association with the positive examples, relative to chance.
_MIN_EVIDENCE = 6.0
# One cue occurrence has value 1 in a text of typical length. A minimum length caps its value in very short texts.
_USUAL_WORDS, _FEW_WORDS = 200, 100
_MAX_PRIOR = 0.99


class ToxicityModel(NamedTuple):
    """The hashes of the cue words, and their weights followed by the intercept."""

    cues: np.ndarray
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame, confirmed: DataFrame, prior: float, *, max_confirmed: int = 10_000
) -> ToxicityModel:
    """Fit a classifier to the ``confirmed`` toxic ids, given the ``prior`` fraction of toxic documents in ``docs``.

    Cue words are selected from document frequencies over the whole corpus. The weights are then fitted on all
    documents and a deterministic sample of at most ``max_confirmed`` positives. Both steps count each near-duplicate
    cluster once, so that benign words in a frequently copied toxic text do not become cues.

    Null, duplicate and unknown confirmed ids are ignored, and different texts with the same id count separately.
    With no positives or no documents, the model has no cues and scores every text at the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1")
    texts = select_id_and_text(docs)
    clusters = find_duplicate_clusters(texts, confirmed)
    toxic_unique_ratio, corpus_unique_ratio = clusters.shares_of_originals()
    if toxic_unique_ratio and corpus_unique_ratio:
        prior = min(prior * toxic_unique_ratio / corpus_unique_ratio, _MAX_PRIOR)
    positives = materialize(
        _sample_representatives(
            texts, clusters.heads.where("confirmed > 0"), max_confirmed
        )
    )
    deduplicated = clusters.without_copies(texts)
    cues = _select_cue_words(positives, deduplicated, prior)
    with (
        sparse_rows(
            _extract_cue_features(positives, cues), len(cues)
        ) as positive_features,
        sparse_rows(
            _extract_cue_features(deduplicated, cues), len(cues)
        ) as unlabelled_features,
    ):
        return ToxicityModel(
            cues, fit_positive_unlabelled(positive_features, unlabelled_features, prior)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each document's full text, without a shuffle.

    Text without cues, including null or empty text, gets the model's lowest score. An existing ``score`` column is
    replaced; all rows and all other columns are preserved.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [np.empty(0)]
        for block in blocks([pa.record_batch({"text": texts})]):
            text_indices, cue_indices, values = _find_cues(block["text"], model.cues)
            margins.append(
                np.bincount(
                    text_indices, model.weights[cue_indices] * values, block.num_rows
                )
                + model.weights[-1]
            )
        return pa.array(sigmoid(np.concatenate(margins)))

    return docs.withColumn("score", score(sanitize_text()))


def _sample_representatives(
    texts: DataFrame, representatives: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the texts of up to ``max_rows`` distinct representatives. The limit bounds broadcast and shuffle size."""
    keys = F.broadcast(bounded_sample(representatives, max_rows).select("key"))
    return (
        add_row_key(texts)
        .join(keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .drop("key")
    )


def _select_cue_words(
    positives: DataFrame, texts: DataFrame, prior: float
) -> np.ndarray:
    """Return the hashes of words in ``positives`` with enough evidence that they occur mostly in toxic documents."""
    positive_counts = _partial_document_frequencies(positives, "confirmed")
    corpus_counts = _partial_document_frequencies(texts, "everywhere")
    counts_by_word = positive_counts.unionByName(
        corpus_counts, allowMissingColumns=True
    ).groupBy("word")
    frequencies = materialize(
        counts_by_word.agg(
            *(F.sum(name).alias(name) for name in ("confirmed", "everywhere"))
        )
    )
    base_rate = frequencies.agg(
        F.try_divide(F.sum("confirmed"), F.sum("everywhere"))
    ).first()[0]
    if not base_rate or base_rate >= 1:
        return np.empty(0, np.int64)
    hits = F.col("confirmed")
    misses = F.col("everywhere") - F.col("confirmed")
    hit_rate = hits / F.col("everywhere")
    llr = hits * F.log(hit_rate / base_rate) + F.coalesce(
        misses * F.log((1 - hit_rate) / (1 - base_rate)), F.lit(0)
    )
    # A word found only in toxic texts has a lift of 1 / prior over the base rate. Require half that on a log scale.
    cue_words = frequencies.where(
        (hits > 1) & (hit_rate > base_rate / prior**0.5) & (llr > _MIN_EVIDENCE)
    )
    return np.sort(cue_words.select("word").toArrow()["word"].to_numpy())


def _partial_document_frequencies(texts: DataFrame, count_col: str) -> DataFrame:
    """Compute per-batch document frequencies for each ``word`` hash."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1 << 24):
            hashes_per_doc = []
            for block in blocks([batch]):
                hashes, offsets = _hash_words(block["text"])
                hashes_per_doc += map(distinct, np.split(hashes, offsets[1:-1]))
            yield pa.record_batch(
                list(np.unique(np.concatenate(hashes_per_doc), return_counts=True)),
                ["word", count_col],
            )

    return texts.mapInArrow(count_frequencies, f"word long, {count_col} long")


def _extract_cue_features(texts: DataFrame, cues: np.ndarray) -> DataFrame:
    """Return a sparse vector per text, with cue indices in ``columns`` and feature values in ``values``."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text_indices, cue_indices, values = _find_cues(block["text"], cues)
            offsets = np.searchsorted(
                text_indices, np.arange(block.num_rows + 1)
            ).astype(np.int32)
            index_lists, value_lists = (
                pa.ListArray.from_arrays(offsets, array)
                for array in (cue_indices, values)
            )
            yield pa.record_batch({"columns": index_lists, "values": value_lists})

    return texts.mapInArrow(featurize, "columns array<long>, values array<double>")


def _find_cues(
    texts: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, cue indices and feature values of the distinct (text, cue) pairs, sorted by pair."""
    hashes, offsets = _hash_words(texts)
    cue_indices = pc.index_in(pa.array(hashes), pa.array(cues)).fill_null(-1).to_numpy()
    match_positions = np.flatnonzero(cue_indices >= 0)
    match_text_indices = np.searchsorted(offsets, match_positions, side="right") - 1
    pairs, counts = np.unique(
        match_text_indices * len(cues) + cue_indices[match_positions],
        return_counts=True,
    )
    text_indices, cue_indices = np.divmod(pairs, max(len(cues), 1))
    return (
        text_indices,
        cue_indices,
        np.sqrt(
            counts
            * _USUAL_WORDS
            / np.maximum(np.diff(offsets), _FEW_WORDS)[text_indices]
        ),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    return word_hashes(words).view(np.int64), words.bounds
