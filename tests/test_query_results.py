"""Every ready-made query with an exact answer, against the SQL beside it."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from forecourt.quality.evaluation import QualityError
from forecourt.queries import layers_sql, quality_sql, replays
from forecourt.queries.defaults import EARLIER_LOAD
from forecourt.queries.index import QUERIES
from tests.comparison import assert_matches_sql, run_sql

# These have no single right answer, and so have tests of their own.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "run_log",
    "approx_region_reach",
    "approx_discount_quantiles",
    "expected_discount_model",
    "region_revenue_forecast",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir):
    """Runs the selected comparisons a few at a time, since one small query leaves most cores idle."""

    def compare(query):
        statement = getattr(
            import_module(f"{query.__module__}_sql"), query.__name__.upper()
        )
        assert_matches_sql(query(spark, rough_dir), statement, rough_dir)

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, QUERIES[name]) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_REFERENCE_SQL]
)
def test_query_matches_its_sql(comparisons, name):
    comparisons[name].result()


def test_the_run_log_sums_up_the_checks_of_each_run(spark, rough_dir):
    summary = f"""
        SELECT count(*) AS steps, 0 AS errors, count(*) FILTER (status = 'fail') AS failed,
            count(*) FILTER (status = 'warn') AS warned
        FROM ({quality_sql.CHECKS_BRONZE})"""
    (first,), (second,) = (
        run_sql(sql, rough_dir)[1]
        for sql in (layers_sql.as_of(summary, EARLIER_LOAD), summary)
    )
    log = (
        replays.run_log(spark, rough_dir)
        .orderBy("occurred_at")
        .drop("occurred_at", "target", "version")
    )
    assert [tuple(row) for row in log.collect()] == [
        ("run-1", "start", None, None, None, None),
        ("run-1", "end", *first),
        ("run-2", "start", None, None, None, None),
        ("run-2", "end", *second),
    ]


@pytest.mark.parametrize(
    ("query", "message"),
    [
        ("reconcile_monthly_revenue", "disagrees"),
        ("daily_load", "stopped at stage silver"),
        ("warning_gate", "states.state_id.unique"),
    ],
)
def test_a_strict_query_raises_its_failure(spark, rough_dir, query, message):
    with pytest.raises(QualityError, match=message):
        QUERIES[query](spark, rough_dir, strict=True)
