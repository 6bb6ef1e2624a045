"""Column expressions for normalizing manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.frames import ColumnOrName, as_column


def safe_trim(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert empty results to null. Tabs and inner spaces are preserved."""
    return F.nullif(F.trim(as_column(text).cast("string")), F.lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Collapse consecutive ASCII whitespace to a single space, then apply `safe_trim`.

    Case, accents and non-breaking spaces are preserved.
    """
    return safe_trim(F.regexp_replace(as_column(text).cast("string"), r"\s+", " "))


def normalize_upper(text: ColumnOrName) -> Column:
    """Normalize and uppercase a code so it can be matched against a lookup table."""
    return F.upper(normalize_text(text))
