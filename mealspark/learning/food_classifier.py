"""A nearest-prototype classifier that predicts the food in an outlined region from its colour."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.constants import FRAME_SCALE
from mealspark.distributed.python_tasks import join_photos
from mealspark.distributed.workspace import collect_bounded, materialize
from mealspark.schemas import DOUBLE, INT, LONG, STRING, record
from mealspark.sources import folders
from mealspark.sources.tables import save_table
from mealspark.vision.masks import fill_outline, picture_outline
from mealspark.vision.pictures import map_pictures
from mealspark.vision.segmenters import MAX_CLASSES

_CHANNELS = ("red", "green", "blue")
_COLOUR_FIELDS = dict.fromkeys(_CHANNELS, DOUBLE)
_REGIONS_SCHEMA = record(
    image_path=STRING, fold=STRING, region_idx=INT, true_food=STRING, **_COLOUR_FIELDS
)
_PROTOTYPES_SCHEMA = record(food_item=STRING, n_train=LONG, **_COLOUR_FIELDS)

# Typical brightness of a well-lit plate, and the brightness range treated as an underexposed plate.
_PLATE_BRIGHTNESS = 247
_DIM_PLATE_RANGE = (170, 235)


def _exposure_gain(pixels: np.ndarray) -> float:
    """Return the gain that corrects an underexposed photo, using the plate's brightness as the reference."""
    brightness = np.quantile(pixels[::4, ::4].mean(axis=2), 0.9)
    return (
        _PLATE_BRIGHTNESS / brightness
        if _DIM_PLATE_RANGE[0] < brightness < _DIM_PLATE_RANGE[1]
        else 1.0
    )


def region_colours(
    hand_labels: DataFrame, photos: DataFrame, frame_scale: float = FRAME_SCALE
) -> DataFrame:
    """Compute the median colour of each region in each readable photo, or null if the region covers no pixels."""

    def extract_colours(rows: Iterator[dict]) -> Iterator[dict]:
        for photo in rows:
            if (pixels := photo.pop("pixels")) is None:
                continue
            gain = _exposure_gain(pixels)
            for region_idx, region in enumerate(photo.pop("regions")):
                region_pixels = pixels[
                    fill_outline(
                        picture_outline(region["polygon"], frame_scale),
                        *pixels.shape[:2],
                    )
                ]
                colour = (
                    dict(zip(_CHANNELS, np.median(region_pixels, axis=0) * gain))
                    if region_pixels.size
                    else {}
                )
                yield {
                    **photo,
                    "region_idx": region_idx,
                    "true_food": region["food_item"],
                    **colour,
                }

    return map_pictures(
        join_photos(photos, hand_labels), extract_colours, _REGIONS_SCHEMA
    )


def _model_path(model_folder: str, model_name: str) -> str:
    return f"{model_folder}/{folders.validate_folder_name(model_name)}/prototypes"


def train_classifier(regions: DataFrame, model_folder: str, model_name: str) -> None:
    """Save each food's prototype colour under ``model_name``, using the median for robustness to label noise."""
    medians = (
        F.percentile_approx(channel, 0.5).alias(channel) for channel in _CHANNELS
    )
    prototypes = regions.groupBy(F.col("true_food").alias("food_item")).agg(
        F.count("*").alias("n_train"), *medians
    )
    save_table(prototypes, _model_path(model_folder, model_name))


def classify(regions: DataFrame, model_folder: str, model_name: str) -> DataFrame:
    """Add the saved model's ``predicted_food``, and ``n_train``, the number of training examples of the true food.

    Regions with a null colour are assigned the most frequent class.
    """
    prototypes = regions.sparkSession.read.schema(_PROTOTYPES_SCHEMA).parquet(
        _model_path(model_folder, model_name)
    )
    foods = sorted(
        collect_bounded(prototypes, MAX_CLASSES, "foods"),
        key=lambda food: (-food.n_train, food.food_item),
    )
    names = pa.array([food.food_item for food in foods] or [None], pa.string())
    colours = np.array(
        [[food[channel] for channel in _CHANNELS] for food in foods], float
    )

    @F.arrow_udf(STRING)
    def predict_food(red: pa.Array, green: pa.Array, blue: pa.Array) -> pa.Array:
        features = np.stack(
            [channel.to_numpy(zero_copy_only=False) for channel in (red, green, blue)]
        )
        best_idx = np.zeros(len(red), int)
        min_distance = np.full(len(red), np.inf)
        for idx, colour in enumerate(colours):
            distance = np.square(features - colour[:, None]).sum(axis=0)
            best_idx = np.where(distance < min_distance, idx, best_idx)
            min_distance = np.fmin(distance, min_distance)
        return names.take(best_idx)

    train_counts = prototypes.select(F.col("food_item").alias("true_food"), "n_train")
    with_counts = regions.join(train_counts, "true_food", "left").fillna(0, ["n_train"])
    predicted_food = predict_food(*_CHANNELS).alias("predicted_food")
    return with_counts.select(
        "image_path", "region_idx", "true_food", "n_train", predicted_food
    )


def train_and_classify(
    hand_labels: DataFrame,
    photos: DataFrame,
    model_folder: str,
    model_name: str,
    frame_scale: float = FRAME_SCALE,
) -> DataFrame:
    """Train on the 'train' fold, save the model, and classify the regions of the 'valid' fold with the saved model."""
    regions = materialize(
        region_colours(hand_labels, photos, frame_scale), "region-colours"
    )
    train_classifier(regions.filter(F.col("fold") == "train"), model_folder, model_name)
    return classify(regions.filter(F.col("fold") == "valid"), model_folder, model_name)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the region count and the classification accuracy."""
    is_correct = F.col("predicted_food").eqNullSafe(F.col("true_food"))
    return predictions.agg(
        F.count("*").alias("n_regions"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
