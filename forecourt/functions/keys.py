"""Column expressions for surrogate and composite keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.frames import ColumnOrName, as_column


def surrogate_key(*parts: ColumnOrName, null_marker: str = "_null_") -> Column:
    """Build a deterministic MD5 key from the parts, cast to strings and joined with ``-``."""
    string_parts = [
        F.coalesce(as_column(part).cast("string"), F.lit(null_marker)) for part in parts
    ]
    return F.md5(F.concat_ws("-", *string_parts))


def concat_strict(separator: str, first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Concatenate strings with a separator. Unlike ``concat_ws``, return null if any input is null."""
    return F.concat(first, *(F.concat(F.lit(separator), other) for other in others))
