"""Image decoding and measurements that do not require a model."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.constants import FRAME_SCALE
from mealspark.distributed.joins import skew_join
from mealspark.distributed.python_tasks import repartition_if_small
from mealspark.functions.geometry import pixel_area
from mealspark.functions.portions import calibrate_area, default_plate
from mealspark.operators.detections import filter_confident
from mealspark.schemas import BINARY, BOOLEAN, DOUBLE, INT, STRING, record
from mealspark.vision.pictures import map_pictures, picture_format

CHANNEL_MEANS = ("mean_red", "mean_green", "mean_blue")
DECODED_SCHEMA = record(
    image_path=STRING,
    decoded=BOOLEAN,
    image_format=STRING,
    width=INT,
    height=INT,
    **dict.fromkeys(CHANNEL_MEANS, DOUBLE),
    channels=INT,
    pixels=BINARY,
)

# A pixel counts as part of the white plate if every channel is at or above this value.
PLATE_WHITE_THRESHOLD = 230


def decode_photos(photos_df: DataFrame, keep_pixels: bool = True) -> DataFrame:
    """Return each photo's format, size, mean colour and row-major RGB ``pixels``; ``decoded`` is false on failure.

    Spark cannot prune columns inside a Python UDF, so pass ``keep_pixels=False`` if the pixels are not needed.
    """

    def build_record(photo: dict) -> dict:
        if (pixels := photo["pixels"]) is None:
            return {"image_path": photo["image_path"], "decoded": False}
        return {
            **photo,
            "decoded": True,
            **dict(zip(("height", "width", "channels"), pixels.shape)),
            **{
                name: pixels[..., channel].mean()
                for channel, name in enumerate(CHANNEL_MEANS)
            },
            "pixels": pixels.tobytes() if keep_pixels else None,
        }

    files_df = repartition_if_small(
        photos_df.select("image_path", "content")
    ).withColumn("image_format", picture_format(F.col("content")))
    return map_pictures(files_df, lambda rows: map(build_record, rows), DECODED_SCHEMA)


def measure_plates(photos_df: DataFrame, frame_scale: float = FRAME_SCALE) -> DataFrame:
    """Measure the plate in each decodable photo.

    ``plate_px`` is the longer side of the white area's bounding box in frame pixels, or null if no pixel is white.
    """

    def measure_diameters(rows: Iterator[dict]) -> Iterator[dict]:
        for photo in rows:
            if photo["pixels"] is not None:
                channel_mask = photo["pixels"] >= PLATE_WHITE_THRESHOLD
                white_mask = (
                    channel_mask[..., 0] & channel_mask[..., 1] & channel_mask[..., 2]
                )
                ys = np.flatnonzero(white_mask.any(axis=1))
                xs = np.flatnonzero(white_mask.any(axis=0))
                plate_px = (
                    round(frame_scale * (max(np.ptp(ys), np.ptp(xs)) + 1))
                    if ys.size
                    else None
                )
                yield {"image_path": photo["image_path"], "plate_px": plate_px}

    files_df = repartition_if_small(photos_df.select("image_path", "content"))
    return map_pictures(
        files_df, measure_diameters, record(image_path=STRING, plate_px=INT)
    )


def compare_plate_scales(
    meals_df: DataFrame,
    photos_df: DataFrame,
    detections_df: DataFrame,
    frame_scale: float = FRAME_SCALE,
) -> DataFrame:
    """Compute each meal's food area in square centimetres using both the assumed and the measured plate size.

    Photos are measured before the join, so it shuffles only the measurements rather than the image data.
    """
    area_px = F.col("area_px")
    plate_cm = default_plate(F.col("plate_diameter_cm"))
    food_area_df = (
        filter_confident(detections_df)
        .groupBy("image_path")
        .agg(F.sum(pixel_area(F.col("polygon"))).alias("area_px"))
    )
    measured_df = (
        measure_plates(photos_df, frame_scale)
        .join(food_area_df, "image_path", "left")
        .fillna(0.0, ["area_px"])
    )
    return skew_join(meals_df, measured_df, ["image_path"], "inner").select(
        "image_id",
        "image_path",
        "plate_px",
        "area_px",
        calibrate_area(area_px, plate_cm).alias("assumed_cm2"),
        calibrate_area(area_px, plate_cm, F.col("plate_px")).alias("measured_cm2"),
    )
