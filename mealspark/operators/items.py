"""Estimate the weight and nutrients of each food item from logged meals and detected outlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.constants import MIN_CONFIDENCE
from mealspark.functions.geometry import pixel_area
from mealspark.functions.numbers import round_columns_to_tenth
from mealspark.functions.paths import annotated_path
from mealspark.functions.portions import portion_weight, scale_nutrients
from mealspark.operators.catalogue import lookup_nutrition, lookup_nutrition_as_of
from mealspark.operators.detections import filter_confident, label_detections
from mealspark.schemas import ITEMS, MEASURES


def measure_outlines(detections: DataFrame) -> DataFrame:
    """Replace the ``polygon`` column with its pixel area, ``area_px``."""
    return detections.withColumn("area_px", pixel_area(F.col("polygon"))).drop(
        "polygon"
    )


def join_meal_outlines(
    meals: DataFrame, detections: DataFrame, threshold: float = MIN_CONFIDENCE
) -> DataFrame:
    """Join each meal log row to the confident detections on its photo, including their ``area_px``.

    Areas are computed before the join, so each outline is measured once regardless of how many meals share
    the photo, and only narrow rows are shuffled. Neither side is aggregated before the join, which lets
    adaptive query execution split the skewed partitions caused by stock photos across tasks.
    """
    return meals.join(
        measure_outlines(filter_confident(detections, threshold)), "image_path"
    )


def add_measures(df: DataFrame) -> DataFrame:
    """Add the nine measures and ``ingredients`` to rows with ``area_px``, ``plate_diameter_cm`` and ``facts``.

    Nutrients are computed from the unrounded weight.
    """
    facts = F.col("facts")
    weight = portion_weight(
        F.col("area_px"), F.col("plate_diameter_cm"), facts["density"]
    )
    return (
        df.withColumn("estimated_weight_g", weight)
        .withColumns(
            {
                **scale_nutrients(F.col("estimated_weight_g"), facts),
                "ingredients": facts["ingredients"],
            }
        )
        .withColumns(round_columns_to_tenth(MEASURES))
        .drop("facts")
    )


def estimate_outline_nutrition(
    outlines: DataFrame, class_names: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Label measured outlines, look up their nutrition facts and add the measure columns."""
    return add_measures(
        lookup_nutrition(label_detections(outlines, class_names), catalogue)
    )


def estimate_items(
    meals: DataFrame,
    detections: DataFrame,
    class_names: DataFrame,
    catalogue: DataFrame,
    threshold: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return one row per log row and food item for every model in ``detections``. Meals without food are dropped."""
    return estimate_outline_nutrition(
        join_meal_outlines(meals, detections, threshold), class_names, catalogue
    )


def estimate_items_as_of(
    meals: DataFrame,
    detections: DataFrame,
    class_names: DataFrame,
    catalogue_versions: DataFrame,
) -> DataFrame:
    """Like :func:`estimate_items`, but use the catalogue version in effect when each meal was logged."""
    labelled = label_detections(join_meal_outlines(meals, detections), class_names)
    return add_measures(lookup_nutrition_as_of(labelled, catalogue_versions))


def to_result_rows(items: DataFrame) -> DataFrame:
    """Project items to the result schema, where ``image_path`` is the overlay and ``source_path`` is the photo."""
    photo_path = F.col("image_path")
    return items.withColumns(
        {"source_path": photo_path, "image_path": annotated_path(photo_path)}
    ).select(*ITEMS.names)
