"""Idempotent jobs that repair the legacy result store and maintain the food catalogue."""

from pyspark.sql import DataFrame

from mealspark.distributed.workspace import materialize
from mealspark.operators.catalogue import (
    validate_catalogue,
    merge_changes,
    validate_changes,
)
from mealspark.operators.history import (
    drop_rerun_copies,
    repair_types,
    restate_nutrients,
)
from mealspark.schemas import TYPED_HISTORY
from mealspark.sources.tables import PartitionedTable, save_table


def migrate_history(history: DataFrame, target: str) -> DataFrame:
    """Write the history as a typed table partitioned by date, and verify the row count."""
    table = PartitionedTable(history.sparkSession, target, TYPED_HISTORY, "meal_date")
    expected_count = history.count()
    table.replace(repair_types(history))
    migrated = table.scan()
    if (actual_count := migrated.count()) != expected_count:
        raise RuntimeError(
            f"The migration wrote {actual_count:,} rows to {target} instead of {expected_count:,}"
        )
    return migrated


def deduplicate_reruns(history: DataFrame, target: str) -> DataFrame:
    """Write the history without the whole-meal duplicates appended by reruns."""
    return save_table(drop_rerun_copies(history), target)


def restate_history(history: DataFrame, catalogue: DataFrame, target: str) -> DataFrame:
    """Write the history with nutrients recomputed from the current catalogue."""
    validate_catalogue(catalogue)
    return save_table(restate_nutrients(history, catalogue), target)


def update_catalogue(
    catalogue: DataFrame, changes: DataFrame, target: str, quarantine: str
) -> DataFrame:
    """Quarantine invalid changes, merge the rest into the catalogue, and write the result if it passes validation."""
    validated = materialize(validate_changes(changes), "catalogue-changes")
    save_table(validated.filter(validated["reject_reason"].isNotNull()), quarantine)
    merged = merge_changes(catalogue, validated)
    validate_catalogue(merged)
    return save_table(merged, target)
