"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, DOCS_SCHEMA


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds documents from (id, text) rows, adding columns that collide with operator columns."""

    def create_corpus(*rows):
        metadata = {
            "lang": F.lit(None).cast("string"),
            "source": F.lit("web"),
            "n_chars": F.length("text").cast("long"),
        }
        return (
            frame(DOCS_SCHEMA, *rows)
            .withColumns(metadata | {name: F.lit(name) for name in CONFLICTING_COLUMNS})
            .coalesce(3)
        )

    return create_corpus


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")
