"""Propagation of source deletions to the warehouse, which incremental loads do not handle.

The raw layer is a full snapshot of the source, so a stored id missing from it has been deleted upstream. Each step
derives its work by comparing stored tables, so a failed job can safely be rerun. Run it after a load that has
passed its checks, because it refreshes the dimensions from all data in the silver layer.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.frames import union_all
from forecourt.models.catalog import DIMENSIONS, FACT, MARTS, MODELS, Model, model_names
from forecourt.plans.mart_refresh import refresh_mart
from forecourt.plans.records import RunRecord
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import DELETED_IDS, Warehouse
from forecourt.quality.evaluation import QualityError
from forecourt.sources.schemas import ENTITIES, SALES, Entity
from forecourt.storage.scratch import materialize

log = logging.getLogger(__name__)


class TooManyDeletionsError(QualityError):
    """Raised when a table's deletions exceed the threshold, which suggests that its extract is truncated."""


def propagate_deletions(
    warehouse: Warehouse, run: RunContext, entities: Sequence[Entity] = ENTITIES
) -> dict[str, int]:
    """Delete ids that are no longer in the raw layer from silver and gold, and return the counts by source table.

    The ids are recorded in `DELETED_IDS` first. For sales, the fact table and the marts, only the affected months are
    rewritten. Deletes do not cascade: a deleted customer's sales remain and appear in the orphan audit. If any table
    would lose more than the configured ``max_deleted_share``, `TooManyDeletionsError` is raised and nothing changes.
    """
    with RunRecord(warehouse, run):
        deleted_dfs = {
            entity: _find_deleted_rows(warehouse, MODELS[entity.silver])
            for entity in entities
        }
        deleted_counts = {entity: df.count() for entity, df in deleted_dfs.items()}
        affected_entities = [entity for entity in entities if deleted_counts[entity]]
        for entity in affected_entities:
            _check_deletion_threshold(warehouse, entity, deleted_counts[entity])
        if affected_entities:
            id_dfs = (
                deleted_dfs[entity].select(
                    F.col(entity.key).alias("id"), F.lit(entity.source)
                )
                for entity in affected_entities
            )
            deleted_ids_df = union_all(df.toDF("id", "table_name") for df in id_dfs)
            warehouse.table(DELETED_IDS).upsert(
                run.stamp(deleted_ids_df), deleted_ids_df.columns
            )
        for entity in affected_entities:
            log.info("Deleting %d rows from %s", deleted_counts[entity], entity.silver)
            warehouse.table(entity.silver).delete(deleted_dfs[entity], [entity.key])
        if (
            SALES in entities
            and not (deleted_facts_df := _find_deleted_rows(warehouse, FACT)).isEmpty()
        ):
            warehouse.table(FACT.name).delete(deleted_facts_df, [FACT.key])
        warehouse.for_each(
            _find_stale_models(warehouse, DIMENSIONS),
            lambda name: warehouse.load(name, run),
        )
        warehouse.for_each(
            _find_stale_models(warehouse, MARTS),
            lambda name: refresh_mart(warehouse, MODELS[name], run),
        )
    return {entity.source: count for entity, count in deleted_counts.items()}


def _find_deleted_rows(warehouse: Warehouse, model: Model) -> DataFrame:
    """Return the stored rows missing from the model's first input, reading only their key and partition columns."""
    stored_df = warehouse[model.name].select(
        *filter(None, (model.key, model.partition_by))
    )
    input_keys_df = warehouse[model.inputs[0]].select(model.key).distinct()
    return materialize(stored_df.join(input_keys_df, model.key, "left_anti"))


def _check_deletion_threshold(
    warehouse: Warehouse, entity: Entity, deleted_count: int
) -> None:
    stored_count = warehouse[entity.silver].count()
    if deleted_count > warehouse.settings.max_deleted_share * stored_count:
        raise TooManyDeletionsError(
            f"The extract of {entity.source} lacks {deleted_count} of {stored_count} ids; nothing was deleted"
        )


def _find_stale_models(
    warehouse: Warehouse, models: Sequence[Model]
) -> tuple[str, ...]:
    """Return the names of the models whose inputs have been written since their last build."""
    notes_by_model = {
        model: warehouse.table(model.name).version().notes for model in models
    }
    return model_names(
        model
        for model in models
        if notes_by_model[model] != warehouse.input_notes(model)
    )
