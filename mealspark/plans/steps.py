"""Individual steps of the estimation pipeline, for debugging unexpected weight or calorie values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.constants import DEFAULT_MODEL, MIN_CONFIDENCE
from mealspark.functions import geometry, numbers, paths, portions, times
from mealspark.operators import catalogue, detections
from mealspark.operators.detections import DETECTION_KEY
from mealspark.operators.items import join_meal_outlines
from mealspark.plans import sql_parts as sql
from mealspark.plans.processing import ITEM_INPUTS
from mealspark.schemas import CATALOGUE_NUMERIC_COLUMNS, MEASURES
from mealspark.sources.inputs import read_input, read_inputs


def zip_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip and explode the parallel arrays in raw model outputs into one row per confident detection."""
    return detections.zip_detections(read_input(spark, data_dir, "model_outputs"))


ZIPPED_DETECTIONS_SQL = f"""
    SELECT output_id, model_name, image_path, (i - 1)::INT AS det_idx,
           class_ids[i] AS class_id, confidences[i] AS confidence, polygons[i] AS polygon
    FROM (SELECT *, generate_subscripts(class_ids, 1) AS i FROM model_outputs)
    WHERE i <= len(polygons) AND {sql.CONFIDENCE_FILTER}"""


def filter_confidence(
    spark: SparkSession, data_dir: str, threshold: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return stored detections whose confidence exceeds ``threshold``."""
    return detections.filter_confident(
        read_input(spark, data_dir, "detections"), threshold
    ).drop("polygon")


CONFIDENT_DETECTIONS_SQL = (
    f"SELECT * EXCLUDE (polygon) FROM detections WHERE {sql.CONFIDENCE_FILTER}"
)


def label_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each detection's label by model name and class ID."""
    labelled = detections.label_detections(
        *read_inputs(spark, data_dir, "detections", "class_names")
    )
    return labelled.select(*DETECTION_KEY, "class_id", "food_item")


DETECTION_LABELS_SQL = """
    SELECT model_name, image_path, det_idx, class_id, food_item
    FROM detections JOIN class_names USING (model_name, class_id)"""


def lookup_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each detection's nutrition facts and flag whether it matched the catalogue or used the default."""
    detections_df, class_names, foods = read_inputs(
        spark, data_dir, "detections", "class_names", "food_catalogue"
    )
    enriched = catalogue.lookup_nutrition(
        detections.label_detections(detections_df, class_names), foods
    )
    return enriched.select(*DETECTION_KEY, "food_item", "listed", "facts.*")


DETECTION_FACTS_SQL = f"""
    SELECT model_name, image_path, det_idx, food_item, f.food_key = lower(food_item) AS listed,
           {sql.select_list({name: f"coalesce({name}, 0)" for name in CATALOGUE_NUMERIC_COLUMNS})},
           coalesce(array_to_string(ingredients, ', '), '') AS ingredients
    FROM ({DETECTION_LABELS_SQL}) {sql.join_catalogue("food_item")}"""


def ingredients_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted ingredients and detection count for each label."""
    return (
        lookup_nutrition(spark, data_dir)
        .groupBy("food_item", "ingredients")
        .agg(F.count("*").alias("n_detections"))
    )


INGREDIENT_TEXTS_SQL = f"""
    SELECT food_item, ingredients, count(*) AS n_detections FROM ({DETECTION_FACTS_SQL}) GROUP BY ALL"""


def truncate_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each outline to the integer pixel coordinates used to compute its area."""
    truncated_polygon = geometry.truncate_polygon(F.col("polygon")).alias("polygon")
    return read_input(spark, data_dir, "detections").select(
        *DETECTION_KEY, truncated_polygon
    )


TRUNCATED_OUTLINES_SQL = """
    SELECT model_name, image_path, det_idx,
           [{'x': trunc(v.x)::BIGINT, 'y': trunc(v.y)::BIGINT} FOR v IN polygon] AS polygon
    FROM detections"""


def polygon_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outline's area from both truncated coordinates (used for portions) and original coordinates."""
    polygon = F.col("polygon")
    areas = geometry.pixel_area(polygon).alias("area_px"), geometry.polygon_area(
        polygon
    ).alias("drawn_area_px")
    return read_input(spark, data_dir, "detections").select(*DETECTION_KEY, *areas)


OUTLINE_AREAS_SQL = f"""
    SELECT model_name, image_path, det_idx, {sql.shoelace_area()} AS area_px, {sql.shoelace_area("")} AS drawn_area_px
    FROM detections"""


def default_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meal log row's plate diameter before and after applying the default."""
    plate_cm = portions.default_plate(F.col("plate_diameter_cm")).alias("plate_cm")
    return read_input(spark, data_dir, "meal_log").select(
        "image_id", "plate_diameter_cm", plate_cm
    )


PLATE_DIAMETERS_SQL = f"SELECT image_id, plate_diameter_cm, {sql.PLATE_DIAMETER} AS plate_cm FROM meal_log"


def _compute_unrounded_portions(spark: SparkSession, data_dir: str) -> DataFrame:
    meals, detections_df, class_names, foods = read_inputs(
        spark, data_dir, *ITEM_INPUTS
    )
    outlines = join_meal_outlines(
        meals, detections.of_model(detections_df, DEFAULT_MODEL)
    )
    plate_cm = portions.default_plate(F.col("plate_diameter_cm"))
    return (
        catalogue.lookup_nutrition(
            detections.label_detections(outlines, class_names), foods
        )
        .withColumn("area_cm2", portions.calibrate_area(F.col("area_px"), plate_cm))
        .withColumn("volume_cm3", portions.estimate_volume(F.col("area_cm2")))
        .withColumn(
            "weight_g",
            portions.estimate_weight(F.col("volume_cm3"), F.col("facts.density")),
        )
    )


_UNROUNDED_PORTIONS_SQL = f"{sql.item_volumes()} {sql.join_catalogue('food_item')} WHERE model_name = 'best_1'"


def calibrate_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's area in pixels and in square centimetres, calibrated by its meal's plate diameter."""
    return _compute_unrounded_portions(spark, data_dir).select(
        "image_id", "det_idx", "area_px", "area_cm2"
    )


ITEM_AREAS_SQL = (
    f"SELECT image_id, det_idx, area_px, area_cm2 FROM {_UNROUNDED_PORTIONS_SQL}"
)


def estimate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's volume from its area, assuming a fixed height."""
    return _compute_unrounded_portions(spark, data_dir).select(
        "image_id", "det_idx", "area_cm2", "volume_cm3"
    )


ITEM_VOLUMES_SQL = f"SELECT image_id, det_idx, area_cm2, volume AS volume_cm3 FROM {_UNROUNDED_PORTIONS_SQL}"


def estimate_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's unrounded weight from its volume and food density."""
    return _compute_unrounded_portions(spark, data_dir).select(
        "image_id", "det_idx", "food_item", "facts.density", "weight_g"
    )


ITEM_WEIGHTS_SQL = f"""
    SELECT image_id, det_idx, food_item, density, volume * density AS weight_g FROM {_UNROUNDED_PORTIONS_SQL}"""


def scale_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's nutrients and the unrounded weight used to scale them."""
    amounts = portions.scale_nutrients(F.col("weight_g"), F.col("facts"))
    items = (
        _compute_unrounded_portions(spark, data_dir)
        .withColumns(amounts)
        .withColumns(numbers.round_columns_to_tenth(amounts))
    )
    return items.select("image_id", "det_idx", "weight_g", *amounts)


ITEM_NUTRIENTS_SQL = f"""
    SELECT * EXCLUDE (ingredients) FROM (
        SELECT image_id, det_idx, volume * density AS weight_g, {sql.select_list(sql.nutrients("weight_g"))}
        FROM {_UNROUNDED_PORTIONS_SQL})"""


def round_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round stored measures to one decimal place to remove the error introduced by float32 storage."""
    rounded_measures = (numbers.round_tenth(name).alias(name) for name in MEASURES)
    return read_input(spark, data_dir, "nutrition_history").select(
        "row_id", *rounded_measures
    )


ROUNDED_MEASURES_SQL = f"""
    SELECT row_id, {sql.select_list({name: sql.round_to_tenth(name) for name in MEASURES})} FROM nutrition_history"""


def annotated_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the overlay path assigned to each meal log row's items."""
    overlay_path = paths.annotated_path(F.col("image_path")).alias("annotated_path")
    return read_input(spark, data_dir, "meal_log").select(
        "image_id", "image_path", overlay_path
    )


OVERLAY_PATHS_SQL = f"SELECT image_id, image_path, {sql.to_overlay_path('image_path')} AS annotated_path FROM meal_log"


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each meal log row's timestamp for display in the gallery."""
    formatted_time = times.format_timestamp(F.col("meal_time")).alias("time_text")
    return read_input(spark, data_dir, "meal_log").select(
        "image_id", "meal_time", formatted_time
    )


TIME_TEXTS_SQL = "SELECT image_id, meal_time, strftime(meal_time, '%Y-%m-%d %H:%M:%S') AS time_text FROM meal_log"
