"""Upserts of corrected meal log rows into the result table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealspark.constants import DEFAULT_MODEL
from mealspark.distributed.joins import skew_join
from mealspark.distributed.workspace import materialize
from mealspark.functions.portions import default_plate
from mealspark.jobs.meals import build_validated_items
from mealspark.operators.detections import prefilter_by_meals
from mealspark.schemas import MEAL_LOG
from mealspark.sources.results import ResultTable

MEAL_KEY = ("image_id", "user_id")


def _version_key() -> Column:
    """Build the sort key for a meal's versions, with fields in order of precedence. Nulls sort lowest."""
    return F.struct(
        "meal_time",
        "image_path",
        default_plate(F.col("plate_diameter_cm")).alias("plate_diameter_cm"),
    )


def get_earliest_versions(meals: DataFrame) -> DataFrame:
    """Return the earliest version of each meal. Rows without an ID cannot be corrected and are dropped."""
    earliest = (
        meals.filter(F.col("image_id").isNotNull())
        .groupBy(*MEAL_KEY)
        .agg(F.min(_version_key()).alias("version"))
    )
    return earliest.select(*MEAL_KEY, "version.*")


def _get_newer_versions(
    meals: DataFrame, merged_versions: DataFrame, stored_items: DataFrame
) -> DataFrame:
    """Return each meal's latest version in ``meals``, unless the table already reflects the same or a later one.

    Items do not store the plate diameter, so those written by another job are superseded by any version with the
    same meal time and photo.
    """
    unknown_plate = F.lit(float("-inf")).alias("plate_diameter_cm")
    stored = stored_items.select(
        *MEAL_KEY, "meal_time", F.col("source_path").alias("image_path"), unknown_plate
    )
    applied = merged_versions.unionByName(stored).withColumn("applied", F.lit(True))
    return (
        applied.unionByName(
            meals.select(*MEAL_LOG.names, F.lit(False).alias("applied"))
        )
        .filter(F.col("image_id").isNotNull())
        .groupBy(*MEAL_KEY)
        .agg(
            F.max(F.struct(_version_key().alias("version"), "applied")).alias("winner")
        )
        .filter(~F.col("winner.applied"))
        .select(*MEAL_KEY, "winner.version.*")
    )


def merge_corrections(
    meals: DataFrame,
    detections: DataFrame,
    class_names: DataFrame,
    catalogue: DataFrame,
    target: str,
    model_name: str = DEFAULT_MODEL,
) -> ResultTable:
    """Upsert each meal in ``meals``, replacing any stored items with those of its latest version.

    Only the meals in the input are aggregated, and only files containing a replaced meal are rewritten. Applied
    versions are recorded alongside the items, so the merge is idempotent and a stale row cannot restore old items,
    even for a meal that now has none.
    """
    results = ResultTable(meals.sparkSession, target)
    item_table = results.of_model(model_name)
    version_table = results.merged_versions(model_name)
    meal_keys = meals.select(*MEAL_KEY).distinct()
    existing = (
        skew_join(df, meal_keys, MEAL_KEY, "left_semi")
        for df in (version_table.read(), item_table.read())
    )
    updates = materialize(_get_newer_versions(meals, *existing), "corrections")
    items = build_validated_items(
        updates,
        prefilter_by_meals(detections, updates),
        class_names,
        catalogue,
        model_name,
    )
    if not updates.isEmpty():
        affected_files = item_table.files_holding(updates.select(*MEAL_KEY))
        unchanged_items = skew_join(
            item_table.read_files(affected_files), updates, MEAL_KEY, "left_anti"
        )
        item_table.swap(affected_files, unchanged_items.unionByName(items), "corrected")
        version_table.append(updates)
    results.activate_if_first(model_name)
    return results
