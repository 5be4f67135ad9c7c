"""Ingestion of uploads and raw log files. Invalid records are quarantined with a reject reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.distributed.python_tasks import repartition_if_small
from mealspark.distributed.workspace import materialize
from mealspark.functions.paths import base_name
from mealspark.operators.uploads import assign_upload_ids, screen_uploads
from mealspark.schemas import MEAL_LOG, STRING, record
from mealspark.sources import folders
from mealspark.sources.loads import LoadTable
from mealspark.sources.meal_log import (
    list_log_files,
    read_log_lines,
    parse_log_files,
    parse_log_lines,
    write_meal_log,
)
from mealspark.sources.photo_files import store_files
from mealspark.sources.tables import save_table

# Up to this many already logged IDs are broadcast to avoid rewriting their photos.
_MAX_BROADCAST_IDS = 1_000_000


def _load_logged_ids(spark: SparkSession, log_folder: str) -> DataFrame:
    """Load the logged IDs from a Parquet index in the log folder. Each log file is parsed once, to index it."""
    id_index = LoadTable(
        spark, f"{log_folder}/_index/ids", record(image_id=STRING, file_name=STRING)
    )
    file_index = LoadTable(
        spark, f"{log_folder}/_index/files", record(file_name=STRING)
    )
    files = list_log_files(spark, log_folder).withColumn(
        "file_name", base_name(F.col("path"))
    )
    new_files = materialize(
        files.join(file_index.read(), "file_name", "left_anti"), "new-log-files"
    )
    if not new_files.isEmpty():
        id_index.append(parse_log_files(new_files).sortWithinPartitions("image_id"))
        file_index.append(new_files)
    return id_index.read().join(files, "file_name", "left_semi").select("image_id")


def _find_already_logged(accepted: DataFrame, log_folder: str) -> DataFrame:
    """Return the IDs in ``accepted`` that are already in the log.

    IDs start with the upload timestamp, so Parquet min/max statistics prune the index to the batch's date range.
    """
    min_id, max_id = accepted.agg(F.min("image_id"), F.max("image_id")).first()
    candidate_ids = _load_logged_ids(accepted.sparkSession, log_folder).filter(
        F.col("image_id").between(min_id, max_id)
    )
    return materialize(
        candidate_ids.join(accepted.select("image_id"), "image_id", "left_semi"),
        "known-uploads",
    )


def _quarantine_uploads(rejected: DataFrame, quarantine: str) -> None:
    """Write rejected files to the quarantine's ``_files`` folder and record one row per upload with its file path."""
    file_path = F.when(
        F.col("content").isNotNull(),
        F.concat(F.lit("_files/"), F.col("upload_id").cast("string")),
    )
    quarantined = store_files(
        rejected.withColumn("image_path", file_path), quarantine
    ).distinct()
    LoadTable(rejected.sparkSession, quarantine, quarantined.schema).append_missing(
        quarantined, ["upload_id"]
    )


def take_in_uploads(
    uploads: DataFrame, photo_root: str, log_folder: str, quarantine: str
) -> None:
    """Write each valid upload to a file and append its row to the CSV log. The job is idempotent.

    The write step emits a row only after its file exists, so the log never references a missing file.
    The batch is deduplicated after that step to keep the photo bytes out of the shuffle.
    """
    validated = screen_uploads(uploads)
    _quarantine_uploads(
        validated.filter(F.col("reject_reason").isNotNull()), quarantine
    )

    def store_and_deduplicate(df: DataFrame) -> DataFrame:
        return store_files(df, photo_root).distinct()

    accepted = assign_upload_ids(
        validated.filter(F.col("reject_reason").isNull())
    ).select(*MEAL_LOG.names, "content")
    if not folders.exists(uploads.sparkSession, log_folder):
        meals = store_and_deduplicate(repartition_if_small(accepted))
    elif (
        logged_ids := _find_already_logged(accepted, log_folder)
    ).count() <= _MAX_BROADCAST_IDS:
        meals = store_and_deduplicate(
            repartition_if_small(accepted).join(
                F.broadcast(logged_ids), "image_id", "left_anti"
            )
        )
    else:
        meals = store_and_deduplicate(accepted).join(
            logged_ids, "image_id", "left_anti"
        )
    write_meal_log(meals, log_folder)


def validate_log_folder(
    spark: SparkSession, log_folder: str, quarantine: str
) -> DataFrame:
    """Strictly parse a folder of raw CSV files and quarantine rejected lines with their file name and reason."""
    parsed = parse_log_lines(read_log_lines(spark, log_folder))
    rejected = parsed.filter(F.col("reject_reason").isNotNull())
    save_table(rejected.select("file_name", "reject_reason", "raw_line"), quarantine)
    return parsed
