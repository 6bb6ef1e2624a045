"""Tests for each pipeline stage, using test cases injected into a clean corpus."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forecourt.llm.queries import checksummed_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, random_text, with_edits

FILTERS = dict(corpus_pipeline.STAGES[:-1])
BENCHMARK_ITEM = random_text(30, 9999)
CLEAN = {n: random_text(120, n) for n in range(100, 400)}
# "Zork" and "grue" are made-up insults, and the token is fake.
TOXIC = {n: f"{random_text(120, n)} zork grue" for n in range(400, 460)}
INJECTED_DOCS = {
    500: CLEAN[100],
    501: with_edits(CLEAN[101], 1, seed=1),
    502: f"{random_text(50, 502)} {BENCHMARK_ITEM.upper()}",
    503: 'token = "madeUpForThisTest" é',
    50: f"{CLEAN[102]} zork grue",
}


@pytest.fixture(scope="module")
def folder(corpus, frame, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in TOXIC)) for n in range(100, 460, 2)]
    corpus(*{**CLEAN, **TOXIC, **INJECTED_DOCS}.items()).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    frame("doc_id long, toxic int", *labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    frame("item_id long, text string", (1, BENCHMARK_ITEM)).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, corpus, folder, tmp_path, monkeypatch
):
    # Document 102 is retained only because its toxic near-duplicate, which has a lower id, is filtered out first.
    expected = checksummed_pieces(corpus(*CLEAN.items(), (503, 'token = "[SECRET]" é')))
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([folder, f"{tmp_path}/packed"])
    actual = spark.read.parquet(f"{tmp_path}/packed")
    assert sorted(row[:5] for row in actual.collect()) == sorted(
        row[:5] for row in expected.collect()
    )


def test_scratch_output_is_deleted_after_next_stage_is_materialized(
    spark, folder, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def stage_spy(spark, docs, sf_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, stage_spy) for name in "abc"]
    )
    assert corpus_pipeline.run(spark, folder).count() == len(
        CLEAN | TOXIC | INJECTED_DOCS
    )
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [path.exists() for path in input_paths] == [True, False, False]


def test_failed_job_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def run_pipeline(**conditions):
        stages = [
            (name, lambda spark, docs, _, condition=condition: docs.where(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main(
            [folder, f"{tmp_path}/packed", "--stages", f"{tmp_path}/stages"]
        )

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    failing_condition = "raise_error('executor lost') IS NULL"
    with pytest.raises(Exception, match="executor lost"):
        run_pipeline(first="doc_id >= 500", second=failing_condition)
    run_pipeline(first=failing_condition, second="doc_id < 502")
    assert sorted(
        row.doc_id for row in spark.read.parquet(f"{tmp_path}/packed").collect()
    ) == [500, 501]


@pytest.mark.parametrize("name", FILTERS)
def test_stage_preserves_edge_case_rows_and_schema(spark, corpus, folder, name):
    docs = corpus(*EDGE_CASE_ROWS)
    actual = FILTERS[name](spark, docs, folder)
    rows = docs.collect()
    assert actual.dtypes == docs.dtypes
    assert sort_rows(actual.collect()) == sort_rows(
        set(rows) if name == "near_duplicates" else rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, folder, name, stage):
    assert stage(spark, corpus(), folder).collect() == []


def test_masking_updates_n_chars(spark, corpus, folder):
    actual = corpus_pipeline.mask_secrets(spark, corpus(*INJECTED_DOCS.items()), folder)
    assert actual.where(F.length("text") == F.col("n_chars")).count() == len(
        INJECTED_DOCS
    )
