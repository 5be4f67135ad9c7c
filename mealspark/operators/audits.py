"""Data quality checks on the meal log and photo folder that explain missing, duplicated or overwritten results."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.constants import MAX_PLATE_CM, MIN_PLATE_CM, OVERLAY_FOLDER, TEMP_PREFIX
from mealspark.distributed.joins import skew_join
from mealspark.functions.numbers import total
from mealspark.functions.paths import annotated_path, base_name, original_path
from mealspark.functions.portions import plate_is_unset
from mealspark.operators.detections import filter_confident, label_detections


def _with_has_file_flag(meals: DataFrame, files: DataFrame) -> DataFrame:
    return meals.join(
        files.select("image_path", F.lit(True).alias("has_file")), "image_path", "left"
    )


def audit_meal_log(meals: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per check with the count and fraction of failing log rows. A log row can fail multiple checks."""
    row_count = F.col("count")
    plate_diameter = F.col("plate_diameter_cm")
    row_checks = {
        "null_id": F.col("image_id").isNull(),
        "null_user": F.col("user_id").isNull(),
        "null_time": F.col("meal_time").isNull(),
        "null_path": F.col("image_path").isNull(),
        "missing_photo": F.col("image_path").isNotNull() & F.col("has_file").isNull(),
        "default_plate": plate_is_unset(plate_diameter),
        "plate_out_of_range": ~plate_is_unset(plate_diameter)
        & ~plate_diameter.between(MIN_PLATE_CM, MAX_PLATE_CM),
    }
    counts_by_id = (
        _with_has_file_flag(meals.groupBy(*meals.columns).count(), files)
        .groupBy("image_id")
        .agg(
            F.sum(row_count).alias("logged"),
            F.count("*").alias("versions"),
            *(
                F.sum(F.when(failed, row_count)).alias(name)
                for name, failed in row_checks.items()
            ),
        )
    )
    n_logged = F.col("logged")
    n_versions = F.col("versions")
    counts = counts_by_id.agg(
        F.sum(n_logged).alias("logged"),
        total(n_logged - n_versions).alias("repeated_row"),
        total(F.when(F.col("image_id").isNotNull() & (n_versions > 1), n_logged)).alias(
            "reused_id"
        ),
        *(total(name).alias(name) for name in row_checks),
    )
    checks = counts.unpivot("logged", None, "check_name", "n_rows")
    return checks.select(
        "check_name", "n_rows", F.try_divide("n_rows", n_logged).alias("share")
    )


def find_meals_without_items(
    meals: DataFrame, detections: DataFrame, class_names: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the log rows for which ``detections`` produce no item, with the first applicable ``reason``."""
    valid_detections = label_detections(filter_confident(detections), class_names)
    flag_sources = {
        "has_file": files,
        "has_detection": detections,
        "has_item": valid_detections,
    }
    tagged_paths = (
        df.select("image_path", F.lit(name).alias("fact"))
        for name, df in flag_sources.items()
    )
    photo_flags = (
        reduce(DataFrame.union, tagged_paths)
        .groupBy("image_path")
        .agg(*(F.bool_or(F.col("fact") == name).alias(name) for name in flag_sources))
    )
    reason = (
        F.when(F.col("image_path").isNull(), "no_path")
        .when(~F.col("has_file"), "no_file")
        .when(~F.col("has_detection"), "no_detections")
        .otherwise("none_kept")
    )
    return (
        skew_join(meals, photo_flags, ["image_path"])
        .fillna(False, list(flag_sources))
        .filter(~F.col("has_item"))
        .select(
            "image_id", "user_id", "meal_time", "image_path", reason.alias("reason")
        )
    )


def find_overlay_name_collisions(meals: DataFrame) -> DataFrame:
    """Return the logged photos whose overlay paths collide because they have the same base name."""
    photos = (
        meals.filter(F.col("image_path").isNotNull())
        .groupBy("image_path")
        .agg(F.count("*").alias("n_log_rows"))
        .withColumn("annotated_path", annotated_path(F.col("image_path")))
    )
    path_counts = photos.groupBy("annotated_path").agg(
        F.count_if(F.col("n_log_rows") > 0).alias("n_paths")
    )
    collisions = skew_join(
        photos, path_counts.filter(F.col("n_paths") > 1), ["annotated_path"], "inner"
    )
    return collisions.select("image_path", "annotated_path", "n_paths", "n_log_rows")


def find_unused_files(
    photos: DataFrame, meals: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the files not referenced as a photo or overlay by the log or any stored item. Nothing is deleted."""
    path = F.col("image_path")
    logged_paths = meals.select(
        F.explode(F.array(path, annotated_path(path))).alias("image_path")
    )
    item_paths = items.select(
        F.explode(F.array(path, original_path(path))).alias("image_path")
    )
    file_kind = (
        F.when(path.startswith(OVERLAY_FOLDER), "overlay")
        .when(base_name(path).startswith(TEMP_PREFIX), "temp")
        .otherwise("other")
    )
    n_bytes = F.length("content").cast("long")
    files = photos.select(
        path, file_kind.alias("file_kind"), n_bytes.alias("n_bytes"), "modified_at"
    )
    referenced_paths = (
        logged_paths.union(item_paths).distinct().withColumn("in_use", F.lit(True))
    )
    # An anti-join would be pushed below the projection and shuffle the photos' binary content.
    return (
        files.join(referenced_paths, "image_path", "left")
        .filter(F.col("in_use").isNull())
        .drop("in_use")
    )


def compute_file_checksums(photos: DataFrame) -> DataFrame:
    """Replace ``content`` with its size (``n_bytes``) and checksum (``sha256``)."""
    checksum_cols = {
        "n_bytes": F.length("content").cast("long"),
        "sha256": F.sha2("content", 256),
    }
    return photos.withColumns(checksum_cols).drop("content")
