"""Helper for running reference SQL against the corpus tables."""

import duckdb

from tests.llm.corpora import sort_rows


def run_corpus_sql(query: str, corpus_dir: str) -> list[tuple]:
    """Run a DuckDB query on a directory's corpus tables and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{corpus_dir}/{name}.parquet')"
            )
        return sort_rows(connection.sql(query).fetchall())
