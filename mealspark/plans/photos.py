"""Image processing queries for meal photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.constants import DEFAULT_MODEL, DEFAULT_NETWORK, IMAGE_FOLDER
from mealspark.distributed.workspace import new_temp_path
from mealspark.functions.geometry import bounding_box
from mealspark.jobs.photos import store_detections
from mealspark.operators.detections import label_detections, of_model
from mealspark.sources.inputs import read_input, read_inputs
from mealspark.sources.tables import save_table
from mealspark.vision.decoding import compare_plate_scales, decode_photos
from mealspark.vision.networks import PublishedNetwork
from mealspark.vision.overlays import annotate_photos
from mealspark.vision.segmentation import photo_statuses
from mealspark.vision.segmenters import Model, resolve_model


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored image's format, size and mean colour, and flag unreadable files."""
    return decode_photos(read_input(spark, data_dir, "photos"), keep_pixels=False).drop(
        "channels", "pixels"
    )


def segment_images(
    spark: SparkSession, data_dir: str, model: Model | str = DEFAULT_MODEL
) -> DataFrame:
    """Run a model on all photos, store the detections and return them with their bounding boxes."""
    photos, class_names = read_inputs(spark, data_dir, "photos", "class_names")
    detections = store_detections(
        photos, class_names, new_temp_path(spark, "detections"), model
    )
    box = bounding_box(F.col("polygon"))
    box_columns = {
        name: box[name].cast("int") for name in ("x_min", "y_min", "x_max", "y_max")
    }
    return detections.withColumns(box_columns).drop("polygon")


def segment_with_trained_network(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    model_name: str = DEFAULT_NETWORK,
) -> DataFrame:
    """Run a network on all photos, store its classes, confidences and outlines, and return them with labels.

    Load the network published as ``model_name`` in ``model_folder``. If no folder is given, use the networks table.
    """
    network = PublishedNetwork(
        spark, model_folder or new_temp_path(spark, "models"), model_name
    )
    if not model_folder:
        network.publish_from(read_input(spark, data_dir, "networks"))
    photos = read_input(spark, data_dir, "photos")
    class_names = network.class_names()
    detections = store_detections(
        photos, class_names, new_temp_path(spark, "detections"), network.model()
    )
    labelled = label_detections(detections, class_names)
    return labelled.select(
        "model_name",
        "image_path",
        "det_idx",
        "class_id",
        "food_item",
        "confidence",
        "polygon",
    )


def isolate_failures(
    spark: SparkSession, data_dir: str, model: Model | str = DEFAULT_MODEL
) -> DataFrame:
    """Return each logged photo's status, distinguishing missing or corrupt files from photos with no detections."""
    meals, photos, class_names = read_inputs(
        spark, data_dir, "meal_log", "photos", "class_names"
    )
    return photo_statuses(meals, photos, resolve_model(model, class_names))


def annotate_images(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Store an overlay for each readable photo under the image folder and return the overlay metadata."""
    photos, detections = read_inputs(spark, data_dir, "photos", "detections")
    overlays = annotate_photos(
        photos.filter(F.col("image_path").startswith(IMAGE_FOLDER)),
        detections,
        model_name,
    )
    return save_table(overlays, new_temp_path(spark, "overlays")).drop(
        "model_name", "content"
    )


def calibrate_plate_scale(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Compare each meal's food area at the measured plate scale with its area at the assumed fixed scale."""
    meals, photos, detections = read_inputs(
        spark, data_dir, "meal_log", "photos", "detections"
    )
    return compare_plate_scales(meals, photos, of_model(detections, model_name))
