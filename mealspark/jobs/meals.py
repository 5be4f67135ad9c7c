"""Jobs that populate the result table from the meal log."""

from pyspark.sql import DataFrame

from mealspark.constants import CAMERA_SCALE, DEFAULT_MODEL, FRAME_SCALE
from mealspark.distributed.workspace import materialize
from mealspark.jobs.photos import export_overlays, segment_and_draw
from mealspark.operators.catalogue import validate_catalogue
from mealspark.operators.detections import of_model, require_model
from mealspark.operators.items import to_result_rows, estimate_items
from mealspark.sources.meal_log import read_meal_log
from mealspark.sources.photo_files import read_files
from mealspark.sources.results import ResultTable
from mealspark.vision.networks import PublishedNetwork
from mealspark.vision.segmentation import explode_detections
from mealspark.vision.segmenters import Model, resolve_model


def build_validated_items(
    meals: DataFrame,
    detections: DataFrame,
    class_names: DataFrame,
    catalogue: DataFrame,
    model_name: str,
) -> DataFrame:
    """Build the result rows for one model, raising if the model is unknown or the catalogue is invalid."""
    require_model(class_names, model_name)
    validate_catalogue(catalogue)
    return to_result_rows(
        estimate_items(meals, of_model(detections, model_name), class_names, catalogue)
    )


def process_log(
    meals: DataFrame,
    detections: DataFrame,
    class_names: DataFrame,
    catalogue: DataFrame,
    target: str,
    model_name: str = DEFAULT_MODEL,
    load_id: str | None = None,
) -> ResultTable:
    """Compute the items for ``meals`` from a model's stored detections and append them to the result table.

    A rerun appends duplicates unless both runs specify the same ``load_id``.
    """
    table = ResultTable(meals.sparkSession, target)
    table.append(
        build_validated_items(meals, detections, class_names, catalogue, model_name),
        model_name,
        load_id,
    )
    return table


def switch_model(
    meals: DataFrame,
    detections: DataFrame,
    class_names: DataFrame,
    catalogue: DataFrame,
    target: str,
    model_name: str,
) -> ResultTable:
    """Rebuild the results with another model and switch reports over once the rebuild is complete."""
    table = ResultTable(meals.sparkSession, target)
    table.replace(
        build_validated_items(meals, detections, class_names, catalogue, model_name),
        model_name,
    )
    return table


def process_photos(
    log_folder: str,
    photo_root: str,
    class_names: DataFrame,
    catalogue: DataFrame,
    target: str,
    overlay_target: str,
    model: Model | str = DEFAULT_MODEL,
    load_id: str | None = None,
    frame_scale: float = FRAME_SCALE,
    quarantine: str | None = None,
) -> ResultTable:
    """Run the end-to-end batch job: read the CSV log and its photos, then write overlays and result items.

    Each photo is segmented once, however many meals share it, and its bytes are never shuffled. Its overlay file is
    written under ``photo_root`` before any result row references it. Malformed log records go to the ``quarantine``
    table, which defaults to the result table's quarantine.
    """
    spark = catalogue.sparkSession
    model = resolve_model(model, class_names)
    table = ResultTable(spark, target)
    validate_catalogue(catalogue)
    meals = read_meal_log(spark, log_folder, quarantine or table.quarantine, load_id)
    paths = materialize(meals.select("image_path").dropna().distinct(), "logged-photos")
    segmented = segment_and_draw(
        read_files(paths, photo_root), model, overlay_target, frame_scale, load_id
    )
    export_overlays(segmented, photo_root)
    items = estimate_items(meals, explode_detections(segmented), class_names, catalogue)
    table.append(to_result_rows(items), model.name, load_id)
    return table


def process_camera_photos(
    log_folder: str,
    photo_root: str,
    model_folder: str,
    model_name: str,
    catalogue: DataFrame,
    target: str,
    overlay_target: str,
    load_id: str | None = None,
    quarantine: str | None = None,
) -> ResultTable:
    """Run the batch job on photos at native camera resolution, using a published network and its class labels."""
    network = PublishedNetwork(catalogue.sparkSession, model_folder, model_name)
    inputs = log_folder, photo_root, network.class_names(), catalogue
    return process_photos(
        *inputs,
        target,
        overlay_target,
        network.model(),
        load_id,
        CAMERA_SCALE,
        quarantine
    )
