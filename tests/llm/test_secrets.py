"""Tests for secret detection and masking. All credentials here are fake."""

import hashlib
import random
import re

import pytest

from forecourt.llm.queries import read_table, secret_spans
from forecourt.llm.secrets import (
    SECRET,
    STANDALONE_DETECTORS,
    WEAK_DETECTORS,
    find_secrets,
    masked,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "MadeUp0" * 5
HEX = "0123456789abcdef" * 2


def reference_scan(text, max_distance=200, whole_matches=()):
    """Find secret spans by brute force, comparing each weak match with every other match."""
    text = text or ""
    candidates = sorted(
        (
            match.start(detector.group),
            detector_index,
            match.end(),
            detector,
            match.start(),
        )
        for detector_index, detector in enumerate(STANDALONE_DETECTORS + WEAK_DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.shortest
    )

    def is_credential_pair(a, b):
        paragraph_break = re.search(
            r"\n[ \t\r]*\n", text[min(a[0], b[0]) : max(a[0], b[0])]
        )
        in_range = b[0] <= a[2] + max_distance and b[2] >= a[0] - max_distance
        return (
            in_range
            and not paragraph_break
            and (a[3].role == SECRET) != (b[3].role == SECRET)
        )

    confirmed = [
        c
        for c in candidates
        if not c[3].weak or any(is_credential_pair(c, other) for other in candidates)
    ]
    spans = sorted(
        (c[4] if c[3].kind in whole_matches else c[0], c[1], c[2], c[3].kind)
        for c in confirmed
    )
    return [(kind, start, end) for start, _, end, kind in spans]


@pytest.mark.parametrize("reach", [7, 200])
def test_random_credential_fragments_match_reference(corpus, reach):
    rng = random.Random(reach)
    fragments = [
        ACCESS,
        RANDOM,
        HEX,
        "AKIASHORT",
        'Token: "',
        "API_KEY=",
        "pwd=hunter2",
        "user: ann",
        "db://host.test:5/x",
    ]
    fillers = [" ", " ", "\n", "\n \n", "é😀 ", " and so on " * 9, ""]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(fillers) for _ in range(n % 12))
        for n in range(400)
    ]
    for row in find_secrets(corpus(*enumerate(texts)), reach=reach).collect():
        assert [tuple(span) for span in row.secrets] == reference_scan(row.text, reach)


def test_weak_matches_are_masked_only_near_a_complementary_match(corpus):
    expected = {
        f"key {RANDOM}": f"key {RANDOM}",
        "user=ann at https://example.test": "user=ann at https://example.test",
        f"{ACCESS} {RANDOM}": "[SECRET] [SECRET]",
        f"{ACCESS}\n\n{RANDOM}": f"[SECRET]\n\n{RANDOM}",
        f"{ACCESS}{' ' * 200}{RANDOM}": f"[SECRET]{' ' * 200}[SECRET]",
        f"{ACCESS}{' ' * 201}{RANDOM}": f"[SECRET]{' ' * 201}{RANDOM}",
        "😀 user=ann password=hunter2!": "😀 user=[SECRET] password=[SECRET]!",
        f'token = "{HEX}.{HEX}x" ends': 'token = "[SECRET]" ends',
        f"{HEX}{ACCESS}": "[SECRET]",
        "token=elevenchars": "token=elevenchars",
        f"\ufeff{HEX}\ufeff\x00😀{HEX}\ufffe": "\ufeff[SECRET]\ufeff\x00😀[SECRET]\ufffe",
    }
    assert (
        dict(
            find_secrets(corpus(*enumerate(expected)))
            .select("text", masked())
            .collect()
        )
        == expected
    )


def test_edge_case_rows(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        (7, HEX),
        (7, HEX),
        (7, f" {HEX}"),
        (None, ACCESS),
        (9, "x " * 100_000 + ACCESS),
    ]
    actual = find_secrets(corpus(*rows)).withColumn("masked", masked()).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [tuple(span) for span in row.secrets] == reference_scan(row.text)
        assert (row.masked == row.text) == (not row.secrets)
        assert all(
            row[name] == name for name in CONFLICTING_COLUMNS if name != "secrets"
        )
    assert find_secrets(corpus()).collect() == []


def test_large_credential_dump_is_fully_masked(corpus):
    actual = (
        find_secrets(corpus((1, "é user=ann pwd=hunter2\n" * 50_000)))
        .select(masked())
        .first()[0]
    )
    assert actual == "é user=[SECRET] pwd=[SECRET]\n" * 50_000


def test_reported_assignment_span_starts_at_key_name(spark, corpus, tmp_path):
    expected = {
        f'😀 Token = "{HEX}"': (1, 0, 1, "assign:2:43,hex:11:43"),
        f"my_apikey:{ACCESS}": (1, 1, 0, "assign:3:30,access:10:30"),
        "secret=twelve_chars": (1, 0, 0, "assign:0:19"),
        "secret=elevenchars": (0, 0, 0, ""),
    }
    corpus(*enumerate(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(secret_spans(spark, str(tmp_path)).collect()) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(expected.values())
    ]


def test_sample_corpus_matches_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in (
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    ):
        matches = reference_scan(text, whole_matches=["assign"])
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        counts = [
            sum(kind == detector.kind for kind, *_ in matches)
            for detector in STANDALONE_DETECTORS
        ]
        assert sum(counts) == len(matches)
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert sorted(secret_spans(spark, corpus_dir).collect()) == sorted(expected)
