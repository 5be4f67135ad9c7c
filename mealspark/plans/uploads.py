"""Plans for ingesting form uploads into the meal log and reassigning photos for a trial run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.distributed.workspace import new_temp_path
from mealspark.functions.paths import is_photo_in_folder, temp_photo_path
from mealspark.jobs.ingest import take_in_uploads
from mealspark.operators.audits import compute_file_checksums
from mealspark.operators.uploads import (
    assign_photos,
    assign_upload_ids,
    find_resubmissions,
    screen_uploads,
)
from mealspark.schemas import MEAL_LOG
from mealspark.sources.inputs import read_input
from mealspark.sources.meal_log import read_meal_log
from mealspark.sources.photo_files import read_files


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload with the form's defaults applied and its rejection reason, if any."""
    validated_df = screen_uploads(read_input(spark, data_dir, "uploads"))
    return validated_df.select(
        "upload_id", "user_id", "file_name", "plate_diameter_cm", "reject_reason"
    ).distinct()


_VALIDATED_UPLOADS_SQL = r"""(
    SELECT DISTINCT * REPLACE (
               coalesce(nullif(user_id, ''), 'USER_101') AS user_id,
               coalesce(plate_diameter_cm, 26) AS plate_diameter_cm),
           CASE WHEN content IS NULL THEN 'no_file'
                WHEN file_name IS NULL OR NOT regexp_matches(lower(file_name), '\.(jpg|jpeg|png)$') THEN 'bad_type'
                WHEN isnan(plate_diameter_cm) OR plate_diameter_cm NOT BETWEEN 10 AND 50 THEN 'bad_plate'
           END AS reject_reason,
           strftime(uploaded_at, 'IMG_%Y%m%d_%H%M%S') AS id_stem, id_stem || '_' || upload_id AS image_id,
           'data/images/' || image_id || '.jpg' AS image_path
    FROM uploads)"""

UPLOAD_VALIDATION_SQL = f"SELECT upload_id, user_id, file_name, plate_diameter_cm, reject_reason FROM {_VALIDATED_UPLOADS_SQL}"


def upload_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's image ID and path in the log, and its temporary path for ad hoc analysis."""
    temp_path = temp_photo_path(F.col("uploaded_at"), F.col("file_name")).alias(
        "temp_path"
    )
    uploads_df = assign_upload_ids(read_input(spark, data_dir, "uploads"))
    return uploads_df.select(
        "upload_id", "image_id", "image_path", temp_path
    ).distinct()


UPLOAD_IDS_SQL = f"""
    SELECT upload_id, image_id, image_path,
           strftime(uploaded_at, 'data/images/temp_%Y%m%d_%H%M%S_') || file_name AS temp_path
    FROM {_VALIDATED_UPLOADS_SQL}"""


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads into a new photo directory and log, and return the records with file sizes and checksums."""
    output_dir = new_temp_path(spark, "ingested")
    take_in_uploads(
        read_input(spark, data_dir, "uploads"),
        output_dir,
        f"{output_dir}/log",
        f"{output_dir}/rejected",
    )
    return compute_file_checksums(
        read_files(read_meal_log(spark, f"{output_dir}/log"), output_dir)
    ).select(
        F.substring_index("image_id", "_", -1).cast("long").alias("upload_id"),
        F.substring_index("image_id", "_", 3).alias("id_stem"),
        *MEAL_LOG.names,
        "n_bytes",
        "sha256",
    )


INGESTED_UPLOADS_SQL = f"""
    SELECT upload_id, id_stem, image_id, user_id, uploaded_at AS meal_time, image_path, plate_diameter_cm,
           octet_length(content) AS n_bytes, sha256(content) AS sha256
    FROM {_VALIDATED_UPLOADS_SQL} WHERE reject_reason IS NULL"""


def resubmitted_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads where a user resubmitted the same file within ten minutes."""
    return find_resubmissions(read_input(spark, data_dir, "uploads"))


RESUBMISSIONS_SQL = """
    SELECT upload_id, user_id, lag(upload_id) OVER series AS previous_upload_id,
           date_diff('second', lag(uploaded_at) OVER series, uploaded_at) AS gap_seconds
    FROM (SELECT DISTINCT * FROM uploads WHERE user_id <> '' AND octet_length(content) > 0)
    WINDOW series AS (PARTITION BY user_id, content ORDER BY uploaded_at, upload_id)
    QUALIFY gap_seconds <= 600"""


def assign_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trial log by assigning the image directory's photos to logged meals in round-robin order."""
    photos_df = read_input(spark, data_dir, "photos").filter(
        is_photo_in_folder(F.col("image_path"))
    )
    return assign_photos(read_input(spark, data_dir, "meal_log"), photos_df)


TRIAL_LOG_SQL = r"""
    WITH files AS (
        SELECT image_path, row_number() OVER (ORDER BY image_path) - 1 AS turn FROM photos
        WHERE regexp_matches(image_path, '^data/images/[^/]*\.(?i:png|jpg|jpeg)$')),
    meals AS (
        SELECT * EXCLUDE (image_path), row_number() OVER (
            ORDER BY meal_time NULLS FIRST, image_id NULLS FIRST, user_id NULLS FIRST, plate_diameter_cm NULLS FIRST
        ) - 1 AS meal_no
        FROM meal_log)
    SELECT image_id, user_id, meal_time, image_path, plate_diameter_cm
    FROM meals LEFT JOIN files ON turn = meal_no % (SELECT greatest(count(*), 1) FROM files)"""
