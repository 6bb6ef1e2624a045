"""Tests for the toxicity and quality classifiers, evaluated on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.families import find_duplicate_clusters
from forecourt.llm.learning import fit_logistic, fit_positive_unlabelled, log_odds
from forecourt.llm.quality import co_train, extract_features, score_quality
from forecourt.llm.queries import quality_scores, read_table, toxicity_scores
from forecourt.llm.risks import sparse_rows
from forecourt.llm.sampling import held_out, clean_labels
from forecourt.llm.toxicity import score_toxicity, train_toxicity
from forecourt.storage.scratch import materialize
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS, random_text, with_edits

LABELS_SCHEMA = "doc_id long, label int"


def f1(pairs):
    true_positives = sum(label and prediction for label, prediction in pairs)
    return 2 * true_positives / sum(label + prediction for label, prediction in pairs)


def test_positive_unlabelled_learning_outperforms_naive_logistic_regression():
    rng = np.random.default_rng(0)
    labels = rng.random(4000) < 0.4
    features = (rng.normal(size=(4000, 3)) + 2 * labels[:, None]).astype(np.float32)
    positive = features[labels][:200]
    naive_model = fit_logistic(np.vstack([positive, features]), np.arange(4200) < 200)
    pu_model = fit_positive_unlabelled(positive, features, prior=0.4)
    assert np.mean((log_odds(naive_model, features) > 0) == labels) < 0.7
    assert np.mean((log_odds(pu_model, features) > 0) == labels) > 0.93


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_toxicity_on_held_out_labels(spark, data_dir, scale, least):
    sf_dir = str(data_dir / scale)
    scored = (
        toxicity_scores(spark, sf_dir)
        .where("held_out")
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
    )
    assert f1(scored.select("toxic", "predicted").collect()) >= least


def test_held_out_labels_have_no_effect_on_scores(spark, corpus_dir, tmp_path):
    flipped = {
        name: F.when(held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("toxic", "quality")
    }
    read_table(spark, corpus_dir, "labels").withColumns(flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, corpus_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for query in (toxicity_scores, quality_scores):
        scores = [
            dict(query(spark, sf_dir).select("doc_id", "score").collect())
            for sf_dir in (corpus_dir, tmp_path)
        ]
        assert scores[0] == pytest.approx(scores[1])


def test_detects_unlabelled_toxic_docs_among_edge_case_rows(corpus, frame):
    # "Zork" and "grue" are made-up insults.
    rows = [
        (n, random_text(80, n, 300) + " Zork, grue!" * (n % 5 == 0))
        for n in range(100, 900)
    ]
    positive_ids = frame(
        "doc_id long", *((n,) for n in range(100, 900, 20)), (100,), (None,), (-5,)
    )
    docs = corpus(*rows, *EDGE_CASE_ROWS)
    model = train_toxicity(docs, positive_ids, 0.2)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(100, 900, 5))

    long_docs = corpus(
        (1, f"{rows[0][1]} " * 500), (2, f"{random_text(40_000, 1, 300)} zork")
    )
    assert [
        row.doc_id
        for row in score_toxicity(long_docs, model).where("score >= 0.5").collect()
    ] == [1]


def test_heavily_duplicated_toxic_docs_cause_no_false_negatives_or_positives(
    corpus, frame
):
    # "Zork", "grue" and "frob" are made-up insults.
    rows = [
        (n, random_text(80, n, 2000) + " zork grue" * (n % 10 == 0))
        for n in range(1000)
    ]
    rows += [
        (
            n,
            with_edits(random_text(300, -(n % 3) - 5000, 2000), n % 4, n)
            + " frob zork" * 3,
        )
        for n in range(1000, 1600)
    ]
    toxic_ids = {n for n, _ in rows if n >= 1000 or n % 10 == 0}
    docs = corpus(*rows)
    positive_ids = frame("doc_id long", *((n,) for n in sorted(toxic_ids)[::2]))
    model = train_toxicity(docs, positive_ids, len(toxic_ids) / len(rows))
    assert {
        row.doc_id
        for row in score_toxicity(docs, model).where("score >= 0.5").collect()
    } == toxic_ids


def test_duplicate_clusters_span_corpus_and_keep_labelled_representative(frame):
    repeated_text = random_text(200, 1)
    other_text = random_text(200, 2)
    rows = [
        (8, repeated_text),
        (9, with_edits(repeated_text, 1, 9)),
        (3, other_text),
        (3, other_text),
        (1, with_edits(repeated_text, 2, 1)),
    ]
    docs = frame(
        DOCS_SCHEMA,
        *rows,
        (20, repeated_text),
        (None, repeated_text),
        (21, random_text(200, 3)),
        (22, ""),
    )
    clusters = find_duplicate_clusters(docs, frame("doc_id long", (8,), (9,), (3,)))
    assert clusters.shares_of_originals() == (2 / 4, 4 / 9)
    assert sorted(row.doc_id for row in clusters.without_copies(docs).collect()) == [
        3,
        8,
        21,
        22,
    ]


def test_training_does_not_deduplicate_docs_that_only_share_a_footer(corpus, frame):
    # The words that begin with "zork" are made-up insults. Texts with the footer have a similarity of about 0.55.
    footer = random_text(100, 9000, 300)
    toxic_ids = set(range(120))
    rows = [
        (n, random_text(35, n, 300) + f" zork{n % 30}" * 3 * (n in toxic_ids))
        for n in range(1500)
    ]
    docs = corpus(*((n, text + f" {footer}" * (n < 600)) for n, text in rows))
    model = train_toxicity(
        docs,
        frame("doc_id long", *((n,) for n in toxic_ids)),
        len(toxic_ids) / len(rows),
    )
    assert {
        row.doc_id
        for row in score_toxicity(docs, model).where("score >= 0.5").collect()
    } == toxic_ids


def test_feature_selection_keeps_all_toxic_terms(corpus, frame):
    # The 800 words that begin with "zork" are made-up insults. Each toxic text has four of them.
    toxic_ids = set(range(800))
    insults = {
        n: "".join(f" zork{n % 200}x{variant}" for variant in range(4))
        for n in toxic_ids
    }
    docs = corpus(
        *((n, random_text(30, n, 300) + insults.get(n, "")) for n in range(8000))
    )
    model = train_toxicity(docs, frame("doc_id long", *((n,) for n in toxic_ids)), 0.1)
    assert {
        row.doc_id
        for row in score_toxicity(docs, model).where("score >= 0.5").collect()
    } == toxic_ids
    assert len(model.cues) == 800


def test_training_on_large_corpus_is_independent_of_doc_ids(spark):
    # "Zork" is a made-up insult. Of the 50,000 distinct texts, 10,000 appear twice.
    n = F.col("id") % 50_000
    text = F.concat(
        F.format_string("a b c w%d", n), F.when(n % 10 == 0, " zork").otherwise("")
    )
    models = []
    for first_id in (0, 1_000_000):
        docs = spark.range(60_000).withColumns(
            {"doc_id": F.col("id") + first_id, "text": text}
        )
        models.append(train_toxicity(docs, docs.where("id % 70 = 0"), 0.1))
    assert len(models[0].cues) == 1
    assert models[0].weights == pytest.approx(models[1].weights)


@pytest.mark.parametrize(
    "values_at_once", [200, 10_000], ids=["several parts", "one part"]
)
def test_sparse_fit_matches_dense_fit_regardless_of_batch_size(frame, values_at_once):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (500, 4)) * (rng.random((500, 4)) < 0.3) / 2
    rows = [(np.flatnonzero(row).tolist(), row[row > 0].tolist()) for row in dense]
    positive = dense[dense[:, 0] > 0][:50]
    with sparse_rows(
        frame("columns array<long>, values array<double>", *rows), 4, values_at_once
    ) as unlabelled:
        model = fit_positive_unlabelled(positive, unlabelled, 0.3, steps=10)
    assert model == pytest.approx(
        fit_positive_unlabelled(positive, dense, 0.3, steps=10)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, ()], ids=["odd", "empty"])
def test_toxicity_score_equals_prior_without_positive_labels(corpus, frame, rows):
    model = train_toxicity(corpus(*rows), frame("doc_id long"), 0.2)
    assert [
        row.score for row in score_toxicity(corpus(*rows), model).collect()
    ] == pytest.approx([0.2] * len(rows))


def test_quality_on_held_out_labels(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    labels = read_table(spark, sf_dir, "labels")
    scored = (
        quality_scores(spark, sf_dir).where("held_out").join(labels, "doc_id").collect()
    )
    assert f1([(not row.quality, not row.keep) for row in scored]) > 0.9
    for score_col in ("content_score", "metadata_score", "score"):
        assert np.mean(
            [row[score_col] - row.quality for row in scored]
        ) == pytest.approx(0, abs=0.03)


def test_co_training_with_few_labels_uses_pseudo_labels_from_both_views(
    spark, corpus_dir
):
    features = materialize(extract_features(read_table(spark, corpus_dir, "documents")))
    labels = clean_labels(read_table(spark, corpus_dir, "labels"), "quality")
    model = co_train(features, labels.where("doc_id < 400"), confidence=0.9)
    assert all(
        0 < count <= labels.where("doc_id < 400").count()
        for count in model.pseudo_labels.values()
    )
    held_out_rows = (
        score_quality(features, model)
        .join(labels.where("doc_id >= 400"), "doc_id")
        .collect()
    )
    assert np.mean([(row.score >= 0.5) == row.label for row in held_out_rows]) > 0.93


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, ()], ids=["odd", "empty"])
def test_quality_without_labels_and_with_one_class(corpus, frame, rows):
    features = materialize(extract_features(corpus(*rows)))

    def train_and_score(*labels):
        return [
            row.score
            for row in score_quality(
                features, co_train(features, frame(LABELS_SCHEMA, *labels), rounds=1)
            ).collect()
        ]

    assert train_and_score() == [0.5] * len(rows)
    assert all(
        0.5 < score <= 1 for score in train_and_score(*((n, 1) for n in range(1, 9)))
    )
