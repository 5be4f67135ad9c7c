"""Food catalogue validation, nutrition lookups and change feed processing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealspark.constants import DEFAULT_FOOD
from mealspark.errors import InvalidCatalogue
from mealspark.functions.portions import format_ingredients
from mealspark.operators.detections import filter_confident
from mealspark.schemas import CATALOGUE_NUMERIC_COLUMNS, MERGED_CATALOGUE

_MAX_REPORTED_ERRORS = 10
_KEYS_PER_BLOCK = 10_000


def validate_catalogue(catalogue: DataFrame) -> None:
    """Raise ``InvalidCatalogue`` unless keys are unique and lower-case, densities are set and a default entry exists."""
    key = F.col("food_key")
    error_reason = (
        F.when(F.count("*") > 1, "is repeated")
        .when(key.isNull() | (key != F.lower(key)), "is not a key in lower case")
        .when(F.count("density") == 0, "has no density")
    )
    checked_keys = catalogue.groupBy(key).agg(error_reason.alias("fault"))
    invalid_or_default = checked_keys.filter(
        F.col("fault").isNotNull() | (key == DEFAULT_FOOD)
    ).take(_MAX_REPORTED_ERRORS)
    if errors := [
        f"{row.food_key!r} {row.fault}" for row in invalid_or_default if row.fault
    ]:
        raise InvalidCatalogue(f"In the food catalogue, {', '.join(errors)}")
    if not invalid_or_default:
        raise InvalidCatalogue(f"The food catalogue has no {DEFAULT_FOOD!r} entry")


def _build_facts_struct() -> Column:
    """Pack a catalogue entry into one struct, so a lookup never mixes its fields with the default entry's."""
    numeric_columns = (
        F.coalesce(name, F.lit(0.0)).alias(name) for name in CATALOGUE_NUMERIC_COLUMNS
    )
    return F.struct(
        *numeric_columns, format_ingredients(F.col("ingredients")).alias("ingredients")
    ).alias("facts")


def lookup_nutrition(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join the catalogue on ``food_key``, adding the entry as ``facts`` and a ``listed`` match flag.

    Unmatched rows get the default entry. Null numeric fields in a matched entry become 0; they are not
    filled from the default.
    """
    entries = catalogue.select("food_key", _build_facts_struct())
    default_facts = (
        entries.filter(F.col("food_key") == DEFAULT_FOOD).select("facts").scalar()
    )
    joined = df.join(entries, "food_key", "left")
    return joined.withColumns(
        {
            "listed": F.col("facts").isNotNull(),
            "facts": F.coalesce("facts", default_facts),
        }
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes, lower-case their keys and add ``reject_reason``, which is null for valid changes."""
    key = F.col("food_key")
    change_kind = F.col("change_kind")
    # NaN sorts above infinity, so one comparison catches both.
    has_invalid_number = F.exists(
        F.array(*CATALOGUE_NUMERIC_COLUMNS), lambda x: (x < 0) | (x >= float("inf"))
    )
    reject_reason = (
        F.when(F.col("changed_at").isNull(), "no_time")
        .when(key.isNull() | (key == ""), "no_key")
        .when(change_kind == "delete", F.when(key == DEFAULT_FOOD, "deletes_default"))
        .when(~change_kind.eqNullSafe("upsert"), "unknown_kind")
        .when(has_invalid_number, "bad_number")
        .when(F.coalesce("density", F.lit(0.0)) == 0, "no_density")
    )
    return (
        changes.distinct()
        .withColumn("food_key", F.lower(key))
        .withColumn("reject_reason", reject_reason)
    )


def _filter_valid_changes(validated_changes: DataFrame) -> DataFrame:
    return validated_changes.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason"
    )


def merge_changes(catalogue: DataFrame, validated_changes: DataFrame) -> DataFrame:
    """Apply the latest valid upsert or delete for each key, recording the ``change_id`` of upserted entries."""
    latest_changes = (
        _filter_valid_changes(validated_changes)
        .groupBy("food_key")
        .agg(
            F.max_by(F.struct("*"), F.struct("changed_at", "change_id")).alias("change")
        )
        .select("change.*")
    )
    upserts = latest_changes.filter(F.col("change_kind") == "upsert").select(
        *MERGED_CATALOGUE.names
    )
    return upserts.unionByName(
        catalogue.join(latest_changes, "food_key", "left_anti"),
        allowMissingColumns=True,
    )


def build_catalogue_versions(
    catalogue: DataFrame, validated_changes: DataFrame
) -> DataFrame:
    """Build the catalogue's SCD Type 2 history over ``[valid_from, valid_to)``; a null bound is open-ended."""
    version_window = Window.partitionBy("food_key").orderBy(
        F.asc_nulls_first("changed_at"), "change_id"
    )
    return (
        catalogue.unionByName(
            _filter_valid_changes(validated_changes), allowMissingColumns=True
        )
        .withColumn("valid_to", F.lead("changed_at").over(version_window))
        .filter(~F.col("change_kind").eqNullSafe("delete"))
        .select(
            "food_key",
            "change_id",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            _build_facts_struct(),
        )
    )


def lookup_nutrition_as_of(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``facts`` and ``change_id`` with a point-in-time join on ``meal_time``; a null time ignores all changes.

    ``food_key`` is replaced by the matched entry's key. Foods with no version at that time match the default entry.
    """

    def join_version(left: DataFrame, name: str, join_key: Column) -> DataFrame:
        version = F.col(name)
        meal_time = F.col("meal_time")
        has_started = version["valid_from"].isNull() | (
            version["valid_from"] <= meal_time
        )
        has_expired = F.coalesce(version["valid_to"] <= meal_time, F.lit(False))
        join_condition = (version["food_key"] == join_key) & has_started & ~has_expired
        return left.join(
            versions.select(F.struct("*").alias(name)), join_condition, "left"
        )

    df = join_version(df, "own", F.col("food_key"))
    df = join_version(df, "fallback", F.when(F.col("own").isNull(), DEFAULT_FOOD))
    matched = F.coalesce("own", "fallback")
    return df.withColumns(
        {name: matched[name] for name in ("food_key", "change_id", "facts")}
    ).drop("own", "fallback")


def find_catalogue_gaps(
    class_names: DataFrame, catalogue: DataFrame, detections: DataFrame
) -> DataFrame:
    """Return the labels missing from the catalogue, with their detection counts and nearest catalogue key."""
    label_key = ["model_name", "class_id"]
    unmatched_labels = class_names.join(
        catalogue, F.lower("food_item") == F.col("food_key"), "left_anti"
    )
    detection_counts = (
        filter_confident(detections)
        .join(unmatched_labels, label_key, "left_semi")
        .groupBy(*label_key)
        .agg(
            F.count("*").alias("n_detections"),
            F.count_distinct("image_path").alias("n_photos"),
        )
    )
    return (
        _with_nearest_key(unmatched_labels.select(*label_key, "food_item"), catalogue)
        .join(detection_counts, label_key, "left")
        .fillna(0, ["n_detections", "n_photos"])
        .select(
            *label_key,
            "food_item",
            "n_detections",
            "n_photos",
            "nearest.nearest_key",
            "nearest.edit_distance",
        )
    )


def _with_nearest_key(labels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``nearest``, the closest key by Levenshtein distance. Keys are searched in blocks to bound array size."""
    n_blocks = catalogue.count() // _KEYS_PER_BLOCK + 1
    blocks = (
        catalogue.filter(F.col("food_key") != DEFAULT_FOOD)
        .groupBy(F.pmod(F.hash("food_key"), n_blocks).alias("block"))
        .agg(F.collect_list("food_key").alias("keys"))
    )

    def score_candidate(key: Column) -> Column:
        return F.struct(
            F.levenshtein(F.lower("food_item"), key).alias("edit_distance"),
            key.alias("nearest_key"),
        )

    return (
        labels.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .join(blocks, "block", "left")
        .groupBy(*labels.columns)
        .agg(F.min(F.array_min(F.transform("keys", score_candidate))).alias("nearest"))
    )
