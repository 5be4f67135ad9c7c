"""Pipelines that build the result table from the meal log and stored detections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.constants import DEFAULT_MODEL
from mealspark.distributed.workspace import new_temp_path
from mealspark.functions.numbers import exact_total
from mealspark.jobs.corrections import get_earliest_versions, merge_corrections
from mealspark.jobs.meals import process_log, switch_model
from mealspark.operators import dashboard
from mealspark.operators.catalogue import build_catalogue_versions, validate_changes
from mealspark.operators.detections import of_model
from mealspark.operators.items import estimate_items, estimate_items_as_of
from mealspark.plans import sql_parts as sql
from mealspark.sources.inputs import read_input, read_inputs

# Input tables for item estimation, in the argument order the jobs expect.
ITEM_INPUTS = ("meal_log", "detections", "class_names", "food_catalogue")
# Key columns identifying an item's meal and detection.
ITEM_KEY = ("image_id", "user_id", "meal_time", "source_path", "det_idx", "food_item")


def process_meal_log(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Store one row of weight and nutrient estimates per food item in each logged meal."""
    return process_log(
        *read_inputs(spark, data_dir, *ITEM_INPUTS),
        new_temp_path(spark, "results"),
        model_name,
    ).read()


MEAL_LOG_ITEMS_SQL = (
    f"SELECT * EXCLUDE (confidence) FROM {sql.items()} WHERE model_name = 'best_1'"
)


def logged_calories_by_food(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute calories per food from the meal log and detections to preview a run without writing results."""
    meals, detections, class_names, catalogue = read_inputs(
        spark, data_dir, *ITEM_INPUTS
    )
    return dashboard.calories_by_food(
        estimate_items(meals, of_model(detections, model_name), class_names, catalogue)
    )


LOGGED_CALORIES_BY_FOOD_SQL = f"SELECT food_item, sum(calories) AS calories FROM ({MEAL_LOG_ITEMS_SQL}) GROUP BY 1"


def replace_model_results(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Overwrite a model's stored results with a full rerun, avoiding the duplicates an append would create."""
    inputs = read_inputs(spark, data_dir, *ITEM_INPUTS)
    target = new_temp_path(spark, "results")
    process_log(*inputs, target, model_name)
    return switch_model(*inputs, target, model_name).read()


def switch_model_results(
    spark: SparkSession, data_dir: str, model_name: str = "best_2"
) -> DataFrame:
    """Write the default model's results, switch to ``model_name`` twice and return the resulting per-food totals."""
    inputs = read_inputs(spark, data_dir, *ITEM_INPUTS)
    target = new_temp_path(spark, "results")
    table = process_log(*inputs, target)
    switch_model(*inputs, target, model_name)
    switch_model(*inputs, target, model_name)
    by_label = table.read().groupBy("model_name", "food_item")
    return by_label.agg(
        F.count("*").alias("n_items"), exact_total(F.col("calories")).alias("calories")
    )


SWITCHED_MODEL_TOTALS_SQL = f"""
    SELECT model_name, food_item, count(*) AS n_items, sum(calories) AS calories
    FROM {sql.items()} WHERE model_name = 'best_2' GROUP BY ALL"""


def upsert_corrected_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earliest version of each meal, then upsert its plate or photo corrections."""
    meals, *lookups = read_inputs(spark, data_dir, *ITEM_INPUTS)
    target = new_temp_path(spark, "results")
    merge_corrections(get_earliest_versions(meals), *lookups, target)
    return (
        merge_corrections(meals, *lookups, target).read().select(*ITEM_KEY, "calories")
    )


_LATEST_VERSIONS_SQL = f"""(
    SELECT * FROM meal_log WHERE image_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY image_id, user_id
        ORDER BY meal_time DESC NULLS LAST, image_path DESC NULLS LAST, {sql.PLATE_DIAMETER} DESC) = 1)"""

CORRECTED_MEAL_ITEMS_SQL = f"""
    SELECT {", ".join(ITEM_KEY)}, calories FROM {sql.items(_LATEST_VERSIONS_SQL)} WHERE model_name = 'best_1'"""


def nutrition_as_of_meal_time(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Estimate weights and calories using the catalogue version in effect at each meal's timestamp."""
    meals, detections, class_names, catalogue = read_inputs(
        spark, data_dir, *ITEM_INPUTS
    )
    versions = build_catalogue_versions(
        catalogue, validate_changes(read_input(spark, data_dir, "catalogue_changes"))
    )
    return (
        estimate_items_as_of(
            meals, of_model(detections, model_name), class_names, versions
        )
        .withColumnRenamed("image_path", "source_path")
        .select(*ITEM_KEY, "food_key", "change_id", "estimated_weight_g", "calories")
    )


ITEMS_AS_OF_MEAL_TIME_SQL = f"""
    WITH edits AS (FROM {sql.VALID_CHANGES} UNION ALL BY NAME SELECT *, 'upsert' AS change_kind FROM food_catalogue),
    portions AS MATERIALIZED (
        SELECT row_number() OVER () AS item_no, * FROM {sql.item_volumes()} WHERE model_name = 'best_1'),
    last_edits AS (
        SELECT * FROM portions JOIN edits ON food_key IN (lower(food_item), 'default')
        WHERE changed_at IS NULL OR changed_at <= meal_time
        QUALIFY row_number() OVER (
            PARTITION BY item_no, food_key ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
    SELECT image_id, user_id, meal_time, image_path AS source_path, det_idx, food_item, food_key, change_id,
           {sql.round_to_tenth("volume * density")} AS estimated_weight_g,
           {sql.nutrients("volume * density")["calories"]} AS calories
    FROM last_edits f WHERE change_kind = 'upsert'
    QUALIFY row_number() OVER (PARTITION BY item_no ORDER BY food_key = 'default') = 1"""
