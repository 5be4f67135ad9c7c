"""Validate uploads, assign their IDs, detect resubmissions and reassign photos to logged meals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.constants import (
    DEFAULT_PLATE_CM,
    DEFAULT_USER,
    MAX_PLATE_CM,
    MIN_PLATE_CM,
)
from mealspark.distributed.ordering import add_row_numbers
from mealspark.functions.paths import (
    has_photo_extension,
    stored_photo_path,
    upload_id_prefix,
)
from mealspark.functions.times import seconds_between
from mealspark.schemas import MEAL_LOG


def screen_uploads(uploads: DataFrame) -> DataFrame:
    """Apply the upload form's defaults and add ``reject_reason``, which is null for valid uploads."""
    user_id = F.col("user_id")
    plate_diameter = F.coalesce("plate_diameter_cm", F.lit(DEFAULT_PLATE_CM))
    reject_reason = (
        F.when(F.col("content").isNull(), "no_file")
        .when(~has_photo_extension(F.coalesce("file_name", F.lit(""))), "bad_type")
        .when(~plate_diameter.between(MIN_PLATE_CM, MAX_PLATE_CM), "bad_plate")
    )
    return uploads.withColumns(
        {
            "user_id": F.when(user_id != "", user_id).otherwise(DEFAULT_USER),
            "plate_diameter_cm": plate_diameter,
            "reject_reason": reject_reason,
        }
    )


def assign_upload_ids(uploads: DataFrame) -> DataFrame:
    """Add the meal log columns ``image_id``, ``meal_time`` and ``image_path`` to each upload.

    IDs end in ``upload_id``, so they are unique within the same second and deterministic across reruns.
    """
    image_id = F.concat_ws(
        "_", upload_id_prefix(F.col("uploaded_at")), F.col("upload_id").cast("string")
    )
    return uploads.withColumns(
        {
            "image_id": image_id,
            "meal_time": F.col("uploaded_at"),
            "image_path": stored_photo_path(image_id),
        }
    )


def find_resubmissions(uploads: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Return uploads made at most ``within_seconds`` after the same user's previous upload of the same file.

    Files are compared by digest to avoid shuffling photo content. Each upload is joined to its predecessor on
    a global row number, which preserves parallelism even if one client keeps resending the same file.
    """
    dedup_keys = ["user_id", "digest"]
    hashed_uploads = (
        uploads.filter((F.col("user_id") != "") & (F.length("content") > 0))
        .select(
            "upload_id",
            "user_id",
            "uploaded_at",
            F.sha2("content", 256).alias("digest"),
        )
        .distinct()
    )
    ordered = add_row_numbers(
        hashed_uploads, [*dedup_keys, "uploaded_at", "upload_id"], "position"
    )
    previous = ordered.select(
        *dedup_keys,
        (F.col("position") + 1).alias("position"),
        F.col("upload_id").alias("previous_upload_id"),
        F.col("uploaded_at").alias("previous_at"),
    )
    gap_seconds = seconds_between(F.col("previous_at"), F.col("uploaded_at"))
    return (
        ordered.join(previous, [*dedup_keys, "position"])
        .select(
            "upload_id",
            "user_id",
            "previous_upload_id",
            gap_seconds.alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") <= within_seconds)
    )


def assign_photos(meals: DataFrame, files: DataFrame) -> DataFrame:
    """Assign files (ordered by path) to meals (ordered by time) round-robin. Paths are null if there are no files.

    This replays a real log's users, times and plates against a small set of photos, to test a model or a cluster
    without copying the users' own photos.
    """
    photos = add_row_numbers(files.select("image_path"), ["image_path"], "photo_no")
    numbered = add_row_numbers(
        meals.drop("image_path"),
        ["meal_time", "image_id", "user_id", "plate_diameter_cm"],
        "turn",
    )
    assigned = numbered.withColumn(
        "photo_no", (F.col("turn") - 1) % max(photos.count(), 1) + 1
    )
    return assigned.join(photos, "photo_no", "left").select(*MEAL_LOG.names)
