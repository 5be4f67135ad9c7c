"""Photo processing jobs that are independent of the meal log and the result table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealspark.constants import (
    DEFAULT_MODEL,
    DEFAULT_PLATE_CM,
    FRAME_SCALE,
    IMAGE_FOLDER,
    MAX_PLATE_CM,
    MIN_PLATE_CM,
    OVERLAY_FOLDER,
)
from mealspark.distributed.python_tasks import (
    limit_arrow_batch_size,
    repartition_if_small,
)
from mealspark.distributed.workspace import materialize
from mealspark.functions.paths import annotated_path
from mealspark.operators.catalogue import validate_catalogue
from mealspark.operators.detections import of_model
from mealspark.operators.items import measure_outlines, estimate_outline_nutrition
from mealspark.schemas import DISPLAY_COLUMNS, OVERLAYS
from mealspark.sources.inputs import save_bucketed
from mealspark.sources.loads import LoadTable
from mealspark.sources.photo_files import (
    list_files,
    read_files,
    read_photo_folder,
    store_files,
    count_read_tasks,
)
from mealspark.sources.tables import save_table
from mealspark.vision.segmentation import OUTCOME, explode_detections, segment_photos
from mealspark.vision.segmenters import Model, resolve_model


def pack_photos(spark: SparkSession, photo_root: str, folder: str, target: str) -> None:
    """Load all files under a folder into a photos table bucketed by path, so joins do not need to shuffle them.

    Paths are partitioned into buckets before the files are read, so this job does not shuffle photo bytes either.
    """
    paths = list_files(spark, photo_root, folder, recursive=True)
    save_bucketed(
        read_files(paths, photo_root), target, "image_path", count_read_tasks(paths)
    )


def store_detections(
    photos: DataFrame,
    class_names: DataFrame,
    target: str,
    model: Model | str = DEFAULT_MODEL,
    frame_scale: float = FRAME_SCALE,
) -> DataFrame:
    """Run a model over all photos and write its detections to ``target`` for downstream jobs."""
    files = repartition_if_small(photos.select("image_path", "content"))
    model = resolve_model(model, class_names)
    return save_table(
        explode_detections(segment_photos(files, model, frame_scale=frame_scale)),
        target,
    )


def overlay_table(spark: SparkSession, path: str) -> LoadTable:
    """Return the table that stores each segmented photo's status, detections and PNG overlay.

    Rows are keyed by photo path, so photos with the same base name keep separate overlays. Parquet column pruning
    lets downstream steps read the detections without loading the images.
    """
    return LoadTable(spark, path, StructType([*OVERLAYS, *OUTCOME]))


def segment_and_draw(
    photos: DataFrame,
    model: Model,
    overlay_target: str,
    frame_scale: float,
    load_id: str | None = None,
) -> DataFrame:
    """Segment the photos and draw their overlays, then append the rows to the overlay table and return them."""
    load_id = load_id or uuid.uuid4().hex
    segmented = segment_photos(
        photos.select("image_path", "content"),
        model,
        draw=True,
        frame_scale=frame_scale,
    )
    table = overlay_table(photos.sparkSession, overlay_target)
    with limit_arrow_batch_size(photos.sparkSession):
        table.append(
            segmented.withColumn("annotated_path", annotated_path(F.col("image_path"))),
            load_id,
        )
    return table.scan([load_id])


def analyze_folder(
    photo_root: str,
    class_names: DataFrame,
    catalogue: DataFrame,
    overlay_target: str,
    folder: str = IMAGE_FOLDER,
    model: Model | str = DEFAULT_MODEL,
    plate_cm: float = DEFAULT_PLATE_CM,
    frame_scale: float = FRAME_SCALE,
) -> DataFrame:
    """Detect foods and estimate nutrients for each photo in a folder (non-recursive), using one plate diameter.

    A photo that is unreadable or shows no food yields one row with only its path set.
    """
    if not MIN_PLATE_CM <= plate_cm <= MAX_PLATE_CM:
        raise ValueError(
            f"The plate must measure {MIN_PLATE_CM:g} to {MAX_PLATE_CM:g} cm, not {plate_cm}"
        )
    model = resolve_model(model, class_names)
    validate_catalogue(catalogue)
    photos = read_photo_folder(catalogue.sparkSession, photo_root, folder)
    segmented = segment_and_draw(photos, model, overlay_target, frame_scale)
    outlines = measure_outlines(explode_detections(segmented)).withColumn(
        "plate_diameter_cm", F.lit(float(plate_cm))
    )
    items = estimate_outline_nutrition(outlines, class_names, catalogue).select(
        "image_path", "det_idx", *DISPLAY_COLUMNS
    )
    known_classes = (
        of_model(class_names, model.name).agg(F.collect_set("class_id")).scalar()
    )
    without_food = segmented.filter(
        ~F.arrays_overlap("detections.class_id", known_classes)
    ).select("image_path")
    return items.unionByName(without_food, allowMissingColumns=True)


def export_overlays(overlays: DataFrame, photo_root: str) -> int:
    """Write one model's stored overlays as PNG files at the paths referenced by result rows, and return the count.

    Photos with the same base name would collide on that path, so their overlays are written to
    ``data/annotated/<photo path>`` instead.
    """
    rendered = overlays.filter(F.col("width").isNotNull())
    is_shared = (F.min("image_path") != F.max("image_path")).alias("is_shared")
    collisions = materialize(
        rendered.groupBy("annotated_path").agg(is_shared).filter("is_shared"),
        "shared-overlay-paths",
    )
    path = F.when(
        F.col("is_shared"), F.concat(F.lit(OVERLAY_FOLDER), "image_path")
    ).otherwise(F.col("annotated_path"))
    files = rendered.join(collisions, "annotated_path", "left").select(
        path.alias("image_path"), "content"
    )
    with limit_arrow_batch_size(overlays.sparkSession):
        return store_files(files, photo_root).distinct().count()
