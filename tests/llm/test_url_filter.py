"""Tests for URL rule matching against a brute-force reference."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from forecourt.llm.queries import url_verdicts
from forecourt.llm.queries_sql import URL_VERDICTS_SQL
from forecourt.llm.url_filter import apply_url_rules
from tests.llm.comparison import run_corpus_sql
from tests.llm.corpora import sort_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def reference_verdict(page_id, url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(h + p), len(h), h + p, v)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_longest_matching_rule_applies_despite_prefix_collisions(frame, prefix_bytes):
    rules = [
        ("net", "/", "block"),
        ("a.net", "/en", "allow"),
        ("b.a.net", "/", "block"),
        ("org", "", "block"),
    ]
    rules += [
        ("b.org", "/é", "allow"),
        ("b.org", "/é", "block"),
        *((f"h{n}.com", "/", "block") for n in range(900)),
    ]
    hosts = [
        "net",
        "A.NET",
        "ba.net",
        "c.b.a.net",
        "a.net:80",
        "a.net.",
        "É.b.org",
        "h7.com",
        "h7x.com",
        "",
        "a..net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/english/x",
        "/EN",
        "?q=/en",
        "/e#n",
        "/é/" + "x" * 50_000,
        "/r?u=ftp://org/",
    ]
    pages = [
        (n, f"https://{host}{path}")
        for n, (host, path) in enumerate(product(hosts, paths))
    ]
    pages += [
        (None, None),
        (None, None),
        (1, "a.net/en"),
        (1, ""),
        (1, "x://a.net/"),
        (1, "x://a.net/"),
    ]
    with_conflicting_cols = frame(PAGES, *pages).withColumns(
        dict.fromkeys(["host", "path", "rule", "digest"], F.lit("x"))
    )
    actual = apply_url_rules(
        with_conflicting_cols, frame(RULES, *rules), prefix_bytes=prefix_bytes
    ).collect()
    assert sort_rows(actual) == sort_rows(
        reference_verdict(*page, rules) for page in pages
    )


def test_handles_edge_case_rules_and_empty_input(frame):
    pages = frame(PAGES, (1, "http://a.net"), (2, None))
    rules = frame(
        RULES,
        (None, "/", "allow"),
        ("", "", "allow"),
        ("a.net", "", None),
        ("NET", None, "allow"),
    )

    def collect_verdicts(*args):
        return sorted(
            apply_url_rules(*args, default="block")
            .select("page_id", "rule", "verdict")
            .collect()
        )

    assert collect_verdicts(pages, rules) == [(1, "net", "allow"), (2, None, "block")]
    assert collect_verdicts(pages, frame(RULES)) == [
        (1, None, "block"),
        (2, None, "block"),
    ]
    assert collect_verdicts(frame(PAGES), rules) == []


def test_verdicts_match_sql_on_sample_corpus(spark, corpus_dir):
    assert sort_rows(url_verdicts(spark, corpus_dir).collect()) == run_corpus_sql(
        URL_VERDICTS_SQL, corpus_dir
    )
