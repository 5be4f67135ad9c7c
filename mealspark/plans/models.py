"""Comparison and evaluation queries for selecting a model and confidence threshold."""

from pyspark.sql import DataFrame, SparkSession

from mealspark.operators import model_comparison, model_evaluation
from mealspark.operators.items import estimate_items
from mealspark.plans import sql_parts as sql
from mealspark.plans.processing import ITEM_INPUTS
from mealspark.sources.inputs import read_inputs

EVALUATION_INPUTS = ("detections", "class_names", "hand_labels")

_MODELS_SQL = "(SELECT DISTINCT model_name FROM class_names)"
REGIONS_SQL = f"""(
    SELECT image_path, fold, region_no, region.food_item AS true_food, {sql.box("region.polygon")} AS true_box
    FROM (SELECT *, generate_subscripts(regions, 1) AS region_no, unnest(regions) AS region FROM hand_labels))"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-food results across all models on the same meal log."""
    return model_comparison.compare_models(
        estimate_items(*read_inputs(spark, data_dir, *ITEM_INPUTS))
    )


MODEL_COMPARISON_SQL = f"""
    SELECT *, calories / nullif(sum(calories) OVER (PARTITION BY model_name), 0) AS calorie_share
    FROM (SELECT model_name, lower(food_item) AS food_key, count(*) AS n_items,
                 count(DISTINCT image_id) AS n_meals, sum(calories) AS calories
          FROM {sql.items()} GROUP BY 1, 2)"""


def confidence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item, meal and calorie totals at each confidence threshold from 5% to 95%."""
    return model_comparison.confidence_sweep(
        *read_inputs(spark, data_dir, *ITEM_INPUTS)
    )


THRESHOLD_SWEEP_SQL = f"""
    SELECT m.model_name, percent::INT AS threshold_pct, count(det_idx) AS n_items,
           count(DISTINCT image_id) AS n_meals, {sql.coalesced_sums("calories")}
    FROM {_MODELS_SQL} m CROSS JOIN range(5, 100, 5) thresholds(percent)
    LEFT JOIN {sql.items(kept="NOT isnan(confidence)")} i ON i.model_name = m.model_name AND confidence > percent / 100
    GROUP BY 1, 2"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of detected foods for each photo and pair of models."""
    return model_comparison.model_disagreement(
        *read_inputs(spark, data_dir, "detections", "class_names")
    )


MODEL_AGREEMENT_SQL = f"""
    WITH foods AS (
        SELECT image_path, food_key, list(model_name) AS seen_by
        FROM {sql.LABELLED_DETECTIONS} WHERE {sql.CONFIDENCE_FILTER} GROUP BY 1, 2)
    SELECT image_path, a.model_name AS model_a, b.model_name AS model_b,
           count_if(a.model_name IN seen_by)::INT AS n_a, count_if(b.model_name IN seen_by)::INT AS n_b,
           count_if(a.model_name IN seen_by AND b.model_name IN seen_by)::INT AS n_common,
           n_common / nullif(n_a + n_b - n_common, 0) AS jaccard
    FROM foods, {_MODELS_SQL} a, {_MODELS_SQL} b WHERE a.model_name < b.model_name GROUP BY 1, 2, 3"""


def model_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per model and food against the ground-truth outlines."""
    return model_evaluation.average_precision(
        *read_inputs(spark, data_dir, *EVALUATION_INPUTS)
    )


AVERAGE_PRECISION_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY model_name, food_key ORDER BY confidence DESC, image_path, det_idx) AS place
        FROM {sql.LABELLED_DETECTIONS} SEMI JOIN hand_labels USING (image_path)),
    targets AS (
        SELECT *, {sql.box_iou("box", "true_box")} AS shared FROM ranked JOIN {REGIONS_SQL} USING (image_path)
        WHERE true_food = food_key AND shared >= 0.5
        QUALIFY row_number() OVER (PARTITION BY model_name, image_path, det_idx ORDER BY shared DESC, region_no) = 1),
    hits AS (
        SELECT model_name, food_key,
               row_number() OVER (PARTITION BY model_name, food_key ORDER BY min(place)) / min(place) AS precise
        FROM targets GROUP BY model_name, food_key, image_path, region_no)
    SELECT model_name, food_key, count(region_no) AS n_regions, count(place) AS n_detections,
           count(precise) AS n_hits, coalesce(sum(precise), 0) / nullif(n_regions, 0) AS average_precision
    FROM (SELECT model_name, true_food AS food_key, region_no FROM {REGIONS_SQL}, {_MODELS_SQL}
          UNION ALL BY NAME SELECT model_name, food_key, place FROM ranked UNION ALL BY NAME FROM hits)
    GROUP BY 1, 2"""


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including missed regions and unmatched detections."""
    return model_evaluation.confusion_matrix(
        *read_inputs(spark, data_dir, *EVALUATION_INPUTS)
    )


CONFUSION_MATRIX_SQL = f"""
    WITH found AS (FROM {sql.LABELLED_DETECTIONS} SEMI JOIN hand_labels USING (image_path) WHERE {sql.CONFIDENCE_FILTER}),
    wanted AS (FROM {REGIONS_SQL}, {_MODELS_SQL}),
    matches AS (
        SELECT *, {sql.box_iou("box", "true_box")} AS shared FROM found JOIN wanted USING (model_name, image_path)
        QUALIFY shared >= 0.5
            AND row_number() OVER (PARTITION BY model_name, image_path, det_idx ORDER BY shared DESC, region_no) = 1
            AND row_number() OVER (PARTITION BY model_name, image_path, region_no ORDER BY shared DESC, det_idx) = 1)
    SELECT *, count(*) AS n_cases FROM (
        SELECT model_name, true_food, food_key AS predicted_food FROM matches
        UNION ALL
        SELECT model_name, true_food, NULL FROM wanted ANTI JOIN matches USING (model_name, image_path, region_no)
        UNION ALL
        SELECT model_name, NULL, food_key FROM found ANTI JOIN matches USING (model_name, image_path, det_idx))
    GROUP BY ALL"""
