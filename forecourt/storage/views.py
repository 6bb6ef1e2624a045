"""Views stored as SQL text, so Spark resolves their tables and files again on every read."""

from pyspark.sql import SparkSession

# The database for global temporary views, which are shared across sessions and dropped when the application exits.
GLOBAL_TEMP_DATABASE = "global_temp"


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Atomically create or replace ``database.view``. Views outside `GLOBAL_TEMP_DATABASE` persist in the catalog."""
    database, view = name.split(".")
    if database == GLOBAL_TEMP_DATABASE:
        spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {view} AS {query}")
    elif spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")


def parquet_relation_sql(pattern: str, base: str | None = None) -> str:
    """Return a SQL relation for the Parquet files at a path. ``base`` is the base path for partition discovery."""
    relation = f"parquet.`{pattern.replace('`', '``')}`"
    return (
        f"{relation} WITH (basePath = {sql_string_literal(base)})" if base else relation
    )


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
