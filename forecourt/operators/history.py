"""SCD Type 2 history: one row per interval in which a key's tracked columns were unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_scd2_changes(
    history_df: DataFrame | None,
    snapshots_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the versions closed by new snapshots, plus all versions that are open afterwards.

    ``snapshots_df`` must have one row per key and ``valid_from`` (the snapshot time), all later than
    ``history_df``. Any number of snapshots is applied in one pass, with one row per snapshot in each key's
    window. Changes to or from null create a version; changes outside ``tracked_cols`` do not. A key missing
    from a snapshot stays open. A version's ``valid_to`` equals the next version's ``valid_from``.
    """
    versions_df = snapshots_df
    if history_df is not None:
        versions_df = versions_df.unionByName(
            history_df.where(F.isnull("valid_to")).select(*snapshots_df.columns)
        )
    key_window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    return (
        versions_df.withColumn(
            "_changed",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window)),
        )
        .where("_changed")
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
        .drop("_changed")
    )
