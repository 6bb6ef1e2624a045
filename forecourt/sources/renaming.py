"""Mapping of source table and column names to warehouse names."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.frames import TableProvider


@dataclass(frozen=True)
class RenamedSource:
    """Exposes a source under the warehouse's table and column names.

    ``names`` maps warehouse names to source names wherever they differ::

        {"sellers": {"table": "hr.staff", "columns": {"seller_id": "staff_no", "seller": "full_name"}}}
    """

    source: TableProvider
    names: Mapping[str, Mapping]

    def __getitem__(self, name: str) -> DataFrame:
        mapping = self.names.get(name, {})
        renames = {
            source_col: target_col
            for target_col, source_col in mapping.get("columns", {}).items()
        }
        return self.source[mapping.get("table", name)].withColumnsRenamed(renames)
