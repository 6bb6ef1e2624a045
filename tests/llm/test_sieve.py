"""Tests for the approximate membership filter that identifies rows with no join match."""

from forecourt.llm.sieve import might_be_in
from tests.comparison import explain_plan


def test_filter_has_no_false_negatives_and_uses_no_python_udf(spark):
    df = spark.range(10_000)
    is_candidate = might_be_in(spark.range(0, 10_000, 100), "id")
    candidate_ids = {row.id for row in df.where(is_candidate).collect()}
    assert candidate_ids >= set(range(0, 10_000, 100)) and len(candidate_ids) < 400
    assert df.where(~is_candidate).count() == 10_000 - len(candidate_ids)
    assert "EvalPython" not in explain_plan(df.where(is_candidate))


def test_empty_filter_matches_no_rows(spark):
    assert spark.range(100).where(might_be_in(spark.range(0), "id")).isEmpty()
