"""Data quality checks to run before a batch or when investigating unexpected results."""

from pyspark.sql import DataFrame, SparkSession

from mealspark.constants import DEFAULT_MODEL
from mealspark.operators import audits, catalogue
from mealspark.operators.detections import of_model
from mealspark.plans import sql_parts as sql
from mealspark.sources.inputs import read_input, read_inputs


def audit_meal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the meal log rows that would be duplicated, dropped or silently given default values."""
    return audits.audit_meal_log(*read_inputs(spark, data_dir, "meal_log", "photos"))


LOG_CHECKS_SQL = f"""
    WITH versions AS (SELECT DISTINCT * FROM meal_log),
    counts AS (
        SELECT count(*) - (SELECT count(*) FROM versions) AS repeated_row,
               count(*) FILTER (
                   image_id IN (SELECT image_id FROM versions GROUP BY 1 HAVING count(*) > 1)) AS reused_id,
               count(*) - count(image_id) AS null_id, count(*) - count(user_id) AS null_user,
               count(*) - count(meal_time) AS null_time, count(*) - count(image_path) AS null_path,
               count(image_path) FILTER (image_path NOT IN (SELECT image_path FROM photos)) AS missing_photo,
               count(*) FILTER (plate_diameter_cm IS DISTINCT FROM {sql.PLATE_DIAMETER}) AS default_plate,
               count(*) FILTER ({sql.PLATE_DIAMETER} NOT BETWEEN 10 AND 50) AS plate_out_of_range
        FROM meal_log)
    SELECT *, n_rows / (SELECT nullif(count(*), 0) FROM meal_log) AS share
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_rows)"""


def meals_without_items(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Return logged meals missing from the results because no items were detected, with the reason for each."""
    meals, detections, *lookups = read_inputs(
        spark, data_dir, "meal_log", "detections", "class_names", "photos"
    )
    return audits.find_meals_without_items(
        meals, of_model(detections, model_name), *lookups
    )


MEALS_WITHOUT_ITEMS_SQL = f"""
    SELECT image_id, user_id, meal_time, image_path,
           CASE WHEN image_path IS NULL THEN 'no_path'
                WHEN image_path NOT IN (SELECT image_path FROM photos) THEN 'no_file'
                WHEN image_path IN (SELECT image_path FROM detections WHERE model_name = 'best_1') THEN 'none_kept'
                ELSE 'no_detections' END AS reason
    FROM meal_log
    ANTI JOIN (FROM {sql.LABELLED_DETECTIONS} WHERE model_name = 'best_1' AND {sql.CONFIDENCE_FILTER}) USING (image_path)"""


def overlay_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged photos whose overlays would overwrite each other."""
    return audits.find_overlay_name_collisions(read_input(spark, data_dir, "meal_log"))


OVERLAY_COLLISIONS_SQL = f"""
    SELECT image_path, {sql.to_overlay_path("image_path")} AS annotated_path,
           count(*) OVER (PARTITION BY annotated_path) AS n_paths, count(*) AS n_log_rows
    FROM meal_log WHERE image_path IS NOT NULL GROUP BY image_path QUALIFY n_paths > 1"""


def unused_photo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that no meal references, with their size in bytes."""
    return audits.find_unused_files(
        *read_inputs(spark, data_dir, "photos", "meal_log", "nutrition_history")
    )


UNUSED_FILES_SQL = f"""
    SELECT image_path,
           CASE WHEN starts_with(image_path, 'data/annotated/') THEN 'overlay'
                WHEN starts_with(string_split(image_path, '/')[-1], 'temp_') THEN 'temp'
                ELSE 'other' END AS file_kind,
           octet_length(content) AS n_bytes, modified_at
    FROM photos ANTI JOIN (
        SELECT image_path FROM meal_log UNION SELECT {sql.to_overlay_path("image_path")} FROM meal_log
        UNION SELECT image_path FROM nutrition_history
        UNION SELECT {sql.to_photo_path("image_path")} FROM nutrition_history) USING (image_path)"""


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels that silently fall back to the default entry, with the closest catalogue key for each."""
    return catalogue.find_catalogue_gaps(
        *read_inputs(spark, data_dir, "class_names", "food_catalogue", "detections")
    )


CATALOGUE_GAPS_SQL = f"""
    SELECT model_name, class_id, food_item, coalesce(n_detections, 0) AS n_detections,
           coalesce(n_photos, 0) AS n_photos, food_key AS nearest_key, edit_distance
    FROM (
        -- levenshtein counts bytes, so each pair's characters are first replaced by ASCII ones.
        SELECT *, array_to_string(list_distinct(string_split(lower(food_item) || food_key, '')), '') AS letters,
               array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS ascii,
               levenshtein(translate(lower(food_item), letters, ascii), translate(food_key, letters, ascii))::INT
                   AS edit_distance
        FROM class_names LEFT JOIN food_catalogue ON food_key <> 'default'
        WHERE lower(food_item) NOT IN (SELECT food_key FROM food_catalogue))
    LEFT JOIN (
        SELECT model_name, class_id, count(*) AS n_detections, count(DISTINCT image_path) AS n_photos
        FROM detections WHERE {sql.CONFIDENCE_FILTER} GROUP BY 1, 2) USING (model_name, class_id)
    QUALIFY row_number() OVER (PARTITION BY model_name, class_id ORDER BY edit_distance, food_key) = 1"""
