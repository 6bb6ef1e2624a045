"""Score document quality by co-training two classifiers on different feature views.

The content view covers character and word frequencies and n-gram repetition. The metadata view covers the page's
source, language, size and line layout. In each round, each classifier pseudo-labels the unlabelled documents it
predicts with high confidence, and the other classifier trains on them. Each view is calibrated on out-of-fold
predictions, and the two are then combined. See Blum and Mitchell, "Combining labeled and unlabeled data with
co-training" (1998).
"""

from collections.abc import Iterator, Sequence
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.learning import fit_calibration, fit_logistic, log_odds
from forecourt.llm.sampling import bounded_sample
from forecourt.llm.texts import (
    NOT_WHITE_SPACE,
    build_alphabet,
    blocks,
    distinct,
    ngram_hashes,
    split_words,
    to_utf8_buffer,
    sanitize_text,
    word_hashes,
)
from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize

_WORD_BUCKETS = 64
_TAG_BUCKETS = 64
_REPEATED_GRAMS = (1, 3, 8)
_LINE_LENGTH_BUCKETS = 12
_NUM_FOLDS = 3
# 129 = 128 ASCII characters plus one non-ASCII bucket; 5 = byte, word and line counts plus two ratios.
_FEATURE_DIMS = {
    "content": 129 + _WORD_BUCKETS + len(_REPEATED_GRAMS),
    "metadata": _TAG_BUCKETS + _LINE_LENGTH_BUCKETS + 5,
}
_LINE_ALPHABET = build_alphabet(rb"[^\n]")


class QualityModel(NamedTuple):
    """Calibrated per-view classifiers, the model combining their margins, and how many pseudo-labels each produced."""

    views: dict[str, np.ndarray]
    combination: np.ndarray
    pseudo_labels: dict[str, int]


def extract_features(
    docs: DataFrame, tags: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return each row's ``doc_id`` with its ``content`` and ``metadata`` feature vectors as packed 16-bit floats.

    ``tags`` names the page metadata columns. Null text is treated as empty, and a null tag is its own category.
    """
    tag_buckets = [
        F.pmod(F.xxhash64(F.lit(tag), F.col(tag).cast("string")), F.lit(_TAG_BUCKETS))
        for tag in tags
    ]
    pages = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        F.array(*tag_buckets).cast("array<long>").alias("tags"),
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            packed = (
                [row.tobytes() for row in view.astype(np.float16)]
                for view in _compute_feature_views(block)
            )
            yield pa.record_batch(
                [block["doc_id"], *packed], ["doc_id", *_FEATURE_DIMS]
            )

    return pages.mapInArrow(
        featurize_batches, "doc_id long, content binary, metadata binary"
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    *,
    rounds: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 10_000,
) -> QualityModel:
    """Fit both classifiers on the output of `extract_features` and `clean_labels`, where 1 means high quality.

    At most ``max_labelled`` labelled documents are used. In each round, each view scores all unlabelled documents and
    pseudo-labels a sample for the other view. A prediction of either class qualifies if it still reaches
    ``confidence`` after subtracting the other view's opposing log-odds, so a weak view cannot degrade a strong one.
    A view receives at most as many pseudo-labels as there are true labels.

    Labels for unknown ids are ignored. With no labels, every document scores 0.5. With labels of only one class,
    every score is biased towards that class.
    """
    if not 0.5 < confidence < 1:
        raise ValueError("The confidence must lie strictly between 0.5 and 1")
    examples = materialize(lookup_join(features, labels, "doc_id", ["label"]))
    labelled = _collect_sample(
        examples.where(F.isnotnull("label")), max_labelled, seed=0
    )
    pseudo_labels = {
        view: labelled.select([view, "label"])[:0] for view in _FEATURE_DIMS
    }
    pairs = list(zip(_FEATURE_DIMS, reversed(_FEATURE_DIMS), strict=True))
    min_margin = log(confidence / (1 - confidence))
    classifiers, combination = _fit_classifiers(labelled, pseudo_labels)
    for round_num in range(1, rounds + 1):
        margins = {
            f"{view}_margin": _margin(classifiers[view], view) for view in _FEATURE_DIMS
        }
        scored = examples.where(F.isnull("label")).withColumns(margins)
        for teacher, student in pairs:
            margin = F.col(f"{teacher}_margin")
            penalty = F.greatest(
                -F.signum(margin) * F.col(f"{student}_margin"), F.lit(0)
            )
            confident = scored.where(F.abs(margin) - penalty >= min_margin).select(
                "doc_id", student, (margin > 0).alias("label")
            )
            sample = _collect_sample(
                confident, len(labelled) // rounds, seed=round_num
            ).drop_columns("doc_id")
            pseudo_labels[student] = pa.concat_tables(
                [pseudo_labels[student], sample.cast(pseudo_labels[student].schema)]
            )
        classifiers, combination = _fit_classifiers(labelled, pseudo_labels)
    return QualityModel(
        classifiers,
        combination,
        {teacher: len(pseudo_labels[student]) for teacher, student in pairs},
    )


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Predict the probability that each row from `extract_features` is high quality.

    Returns ``content_score``, ``metadata_score`` and the combined ``score``.
    """
    margins = features.select(
        "doc_id",
        *(_margin(model.views[view], view).alias(view) for view in _FEATURE_DIMS),
    )
    *weights, intercept = model.combination.tolist()
    combined = sum(
        (
            weight * F.col(view)
            for weight, view in zip(weights, _FEATURE_DIMS, strict=True)
        ),
        F.lit(intercept),
    )
    logits = {f"{view}_score": F.col(view) for view in _FEATURE_DIMS} | {
        "score": combined
    }
    return margins.select(
        "doc_id",
        *((1 / (1 + F.exp(-margin))).alias(name) for name, margin in logits.items()),
    )


def _fit_classifiers(
    labelled: pa.Table, pseudo_labels: dict[str, pa.Table]
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Fit each view's classifier, with calibration applied to its weights, and the model that combines them.

    Each classifier averages one model per fold of the true labels, so every label can also calibrate a model that was
    not trained on it. The views are not independent, so their combination weights are fitted too.
    """
    labels = labelled["label"].to_numpy()
    fold_ids = np.arange(len(labelled)) % _NUM_FOLDS
    classifiers, calibrated_margins = {}, []
    for view, pseudo_rows in pseudo_labels.items():
        features = _unpack_features(labelled[view], view)
        oof_margins = np.zeros(len(labelled))
        fold_models = []
        for is_held_out in (fold_ids == fold for fold in range(_NUM_FOLDS)):
            x_train = np.vstack(
                [features[~is_held_out], _unpack_features(pseudo_rows[view], view)]
            )
            fold_models.append(
                fit_logistic(
                    x_train,
                    np.append(labels[~is_held_out], pseudo_rows["label"].to_numpy()),
                )
            )
            oof_margins[is_held_out] = log_odds(fold_models[-1], features[is_held_out])
        slope, intercept = fit_calibration(oof_margins[:, None], labels)
        classifiers[view] = slope * np.mean(fold_models, axis=0)
        classifiers[view][-1] += intercept
        calibrated_margins.append(slope * oof_margins + intercept)
    return classifiers, fit_calibration(np.column_stack(calibrated_margins), labels)


def _collect_sample(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    return bounded_sample(df, max_rows, seed).toArrow().sort_by("doc_id")


def _margin(classifier: np.ndarray, view: str) -> Column:
    @F.arrow_udf("double")
    def compute_margin(packed: pa.Array) -> pa.Array:
        return pa.array(log_odds(classifier, _unpack_features(packed, view)))

    return compute_margin(view)


def _unpack_features(packed: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float16).reshape(
        -1, _FEATURE_DIMS[view]
    )


def _compute_feature_views(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Compute the content and metadata feature matrices for a block of pages."""
    data, offsets = to_utf8_buffer(block["text"])
    words = split_words(pc.ascii_lower(block["text"]), NOT_WHITE_SPACE)
    lines = split_words(block["text"], _LINE_ALPHABET)
    hashes, tags = word_hashes(words), block["tags"]
    content = [
        _sqrt_frequencies(np.minimum(data, 128), offsets, 129),
        _sqrt_frequencies(
            (hashes % _WORD_BUCKETS).astype(np.int64), words.bounds, _WORD_BUCKETS
        ),
        *(
            _repeated_ngram_ratio(ngram_hashes(hashes, n), words.bounds, n)
            for n in _REPEATED_GRAMS
        ),
    ]
    line_buckets = np.minimum(
        np.log2(lines.ends - lines.starts).astype(np.int64), _LINE_LENGTH_BUCKETS - 1
    )
    log_bytes, log_words, log_lines = (
        np.log1p(np.diff(bounds)) for bounds in (offsets, words.bounds, lines.bounds)
    )
    metadata = [
        _sqrt_frequencies(
            tags.flatten().to_numpy(), tags.offsets.to_numpy(), _TAG_BUCKETS
        )
        / 4,
        _sqrt_frequencies(line_buckets, lines.bounds, _LINE_LENGTH_BUCKETS),
        np.column_stack([log_bytes, log_words, log_lines, log_words - log_lines]) / 4,
        log_bytes - log_words,
    ]
    return 4 * np.column_stack(content), 4 * np.column_stack(metadata)


def _sqrt_frequencies(
    bucket_ids: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the square root of each bucket's relative frequency in each text."""
    counts = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(counts)) * n_buckets, counts) + bucket_ids
    histograms = np.bincount(flat_indices, minlength=len(counts) * n_buckets).reshape(
        -1, n_buckets
    )
    return np.sqrt(histograms / np.maximum(counts, 1)[:, None])


def _repeated_ngram_ratio(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that repeat an earlier one."""
    ngrams_per_text = (
        hashes[start : max(start, end - n + 1)]
        for start, end in zip(offsets, offsets[1:])
    )
    return np.array(
        [
            1 - len(distinct(ngrams)) / len(ngrams) if len(ngrams) else 0
            for ngrams in ngrams_per_text
        ]
    )
