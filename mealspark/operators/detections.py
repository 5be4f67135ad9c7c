"""Filter and label model detections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.constants import MIN_CONFIDENCE
from mealspark.distributed.workspace import materialize
from mealspark.errors import ModelUnavailable

DETECTION_KEY = ("model_name", "image_path", "det_idx")

# Maximum number of detections per model and photo that may be collected into a single row.
CROWD_LIMIT = 512
_MAX_BROADCAST_PATHS = 100_000


def of_model(df: DataFrame, model_name: str) -> DataFrame:
    """Filter detections or class names to one model."""
    return df.filter(F.col("model_name") == model_name)


def prefilter_by_meals(df: DataFrame, meals: DataFrame) -> DataFrame:
    """Filter detections or photos to the image paths in a small batch of ``meals`` to reduce downstream work.

    Uses a broadcast semi join. A larger batch would require shuffling wide rows, so ``df`` is returned unfiltered.
    """
    if meals.count() > _MAX_BROADCAST_PATHS:
        return df
    return df.join(F.broadcast(meals.select("image_path")), "image_path", "left_semi")


def require_model(class_names: DataFrame, model_name: str) -> None:
    """Raise ``ModelUnavailable`` if the model has no class names, as its run would silently write no rows."""
    if of_model(class_names, model_name).isEmpty():
        raise ModelUnavailable(f"Unknown model {model_name!r}: it has no class names")


def filter_scored(detections: DataFrame) -> DataFrame:
    """Drop detections whose confidence is null or NaN."""
    return detections.filter(F.col("confidence").isNotNull() & ~F.isnan("confidence"))


def filter_confident(
    detections: DataFrame, threshold: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep detections strictly above ``threshold``. Spark orders NaN above all numbers, so it is dropped first."""
    return filter_scored(detections).filter(F.col("confidence") > threshold)


def label_detections(detections: DataFrame, class_names: DataFrame) -> DataFrame:
    """Add the model's original label as ``food_item`` and its lower-case form as ``food_key``.

    Detections with an unknown class are dropped.
    """
    labels = class_names.select(
        "model_name", "class_id", "food_item", F.lower("food_item").alias("food_key")
    )
    return detections.join(labels, ["model_name", "class_id"])


def zip_detections(
    model_outputs: DataFrame, threshold: float = MIN_CONFIDENCE
) -> DataFrame:
    """Explode each output's parallel arrays into one row per confident detection, truncating to the shortest array."""
    array_columns = {
        "class_id": "class_ids",
        "confidence": "confidences",
        "polygon": "polygons",
    }
    min_length = F.least(*(F.array_size(name) for name in array_columns.values()))
    zipped = F.slice(F.arrays_zip(*array_columns.values()), 1, min_length)
    id_columns = ["output_id", "model_name", "image_path"]
    exploded = model_outputs.select(
        *id_columns, F.posexplode(zipped).alias("det_idx", "found")
    )
    fields = (
        F.col("found")[source].alias(name) for name, source in array_columns.items()
    )
    return filter_confident(exploded.select(*id_columns, "det_idx", *fields), threshold)


def split_by_photo_skew(
    detections: DataFrame, limit: int = CROWD_LIMIT
) -> tuple[DataFrame, DataFrame | None]:
    """Split detections by photo into ``(regular, skewed)``; ``skewed`` is None if no photo is too large for one task.

    ``det_idx`` is unique per model and photo, so an index beyond the limit identifies a skewed photo.
    This check can use Parquet statistics instead of scanning the rows.
    """
    overflow = detections.filter(~F.col("det_idx").between(0, limit - 1))
    if overflow.isEmpty():
        return detections, None
    skewed_paths = materialize(
        overflow.select("image_path").distinct(), "crowded-photos"
    )
    return detections.join(skewed_paths, "image_path", "left_anti"), detections.join(
        skewed_paths, "image_path", "left_semi"
    )
