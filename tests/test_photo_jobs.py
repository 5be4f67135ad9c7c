"""Tests for the image processing jobs, using the JVM decoders and a simple flood fill as references."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from mealspark.jobs.meals import process_photos
from mealspark.jobs.photos import analyze_folder, export_overlays, store_detections
from mealspark.plans import photos as queries
from mealspark.plans import sql_parts as sql
from mealspark.plans.processing import MEAL_LOG_ITEMS_SQL
from mealspark.plans.streams import stream_upload_nutrition
from mealspark.plans.uploads import UPLOAD_VALIDATION_SQL
from mealspark.schemas import DISPLAY_COLUMNS
from mealspark.sources.inputs import read_input, read_inputs
from mealspark.sources.meal_log import write_meal_log
from mealspark.sources.photo_files import (
    list_files,
    read_files,
    read_photo_folder,
    store_files,
)
from tests.builders import add_file, read_sample_rows, table, write_files
from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.pixel_checks import (
    colour_key_detections,
    decode_with_jvm,
    decode_with_library,
)


@pytest.fixture(scope="module")
def files(data_dir) -> dict[str, bytes]:
    return {
        row["image_path"]: row["content"]
        for row in read_sample_rows(data_dir, "photos")
    }


@pytest.fixture(scope="module")
def photo_root(files, tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("photos") / "día 1", files)


@pytest.fixture(scope="module")
def pictures(spark, files, tmp_path_factory) -> dict[str, np.ndarray]:
    return decode_with_jvm(spark, tmp_path_factory.mktemp("decoded"), files)


@pytest.fixture(scope="module")
def detections(pictures, data_dir) -> list[tuple]:
    return colour_key_detections(pictures, read_sample_rows(data_dir, "class_names"))


def prepare_input_tables(target_dir, data_dir: str, **overrides) -> str:
    """Write the input tables for meal items, using sample rows unless overridden, and return their directory."""
    for name in {"meal_log", "detections", "class_names", "food_catalogue", *overrides}:
        add_file(
            target_dir, name, overrides.get(name) or read_sample_rows(data_dir, name)
        )
    return str(target_dir)


def make_photo_table(spark, files: dict[str, bytes]):
    return table(
        spark,
        "photos",
        [{"image_path": path, "content": content} for path, content in files.items()],
    )


def test_decoding_matches_jvm_decoders(spark, data_dir, files, pictures):
    rows = {
        row.image_path: row[1:]
        for row in queries.decode_images(spark, data_dir).collect()
    }
    assert (
        {path for path, row in rows.items() if row == (False, *[None] * 6)}
        == set(files) - set(pictures)
        != set()
    )
    for path, pixels in pictures.items():
        image_format, tolerance = (
            ("png", 1e-9) if files[path][1:4] == b"PNG" else ("jpeg", 1)
        )
        assert rows[path][:4] == (True, image_format, pixels.shape[1], pixels.shape[0])
        assert rows[path][4:] == pytest.approx(pixels.mean(axis=(0, 1)), abs=tolerance)


def test_segmentation_matches_flood_fill(spark, data_dir, detections):
    expected_boxes = [
        (*row[:5], *(int(row[5][corner][axis]) for corner in (0, 2) for axis in "xy"))
        for row in detections
    ]
    assert_rows_equal(queries.segment_images(spark, data_dir), expected_boxes)


def test_reports_processing_status_for_each_logged_photo(
    spark, data_dir, files, pictures, detections
):
    detection_counts = Counter(row[1] for row in detections)

    def get_expected_status(path: str) -> tuple:
        if path in pictures:
            return (
                path,
                "ok" if detection_counts[path] else "empty",
                None,
                detection_counts[path],
                False,
            )
        return path, "error", "unreadable" if path in files else "missing", 0, True

    logged_paths = {
        row["image_path"] for row in read_sample_rows(data_dir, "meal_log")
    } - {None}
    status_df = queries.isolate_failures(spark, data_dir)
    assert_rows_equal(
        status_df.withColumn("error_message", status_df.error_message.isNotNull()),
        map(get_expected_status, logged_paths),
    )


def test_process_photos_end_to_end(
    spark, data_dir, photo_root, pictures, detections, tmp_path
):
    write_meal_log(read_input(spark, data_dir, "meal_log"), f"{tmp_path}/log")
    class_names_df, catalogue_df = read_inputs(
        spark, data_dir, "class_names", "food_catalogue"
    )
    result_table = process_photos(
        f"{tmp_path}/log",
        photo_root,
        class_names_df,
        catalogue_df,
        f"{tmp_path}/r",
        f"{tmp_path}/o",
    )
    assert_matches_sql(
        result_table.read(),
        MEAL_LOG_ITEMS_SQL,
        prepare_input_tables(tmp_path, data_dir, detections=detections),
    )

    readable_paths = {
        row["image_path"] for row in read_sample_rows(data_dir, "meal_log")
    } & set(pictures)
    assert export_overlays(
        spark.read.parquet(f"{tmp_path}/o"), f"{tmp_path}/site"
    ) == len(readable_paths)
    basename_counts = Counter(path.rpartition("/")[2] for path in readable_paths)
    assert max(basename_counts.values()) > 1
    overlays = {}
    for path in readable_paths:
        name = path.rpartition("/")[2]
        overlay_path = "data/annotated/" + (
            f"annotated_{name}" if basename_counts[name] == 1 else path
        )
        overlays[path] = Path(photo_root, overlay_path).read_bytes()
        assert overlays[path] == (tmp_path / "site" / overlay_path).read_bytes()
    shapes = {
        path: pixels.shape
        for path, pixels in decode_with_library(spark, overlays).items()
    }
    assert shapes == {path: pictures[path].shape for path in readable_paths}


def test_analyze_folder_matches_sql_and_validates_plate_diameter(
    spark, data_dir, files, photo_root, detections, tmp_path
):
    file_paths = [path for path in files if path.rpartition("/")[0] == "data/images"]
    image_paths = [
        path for path in file_paths if path.lower().endswith((".png", ".jpg", ".jpeg"))
    ]
    meal_log_rows = [
        {"image_id": path, "image_path": path, "plate_diameter_cm": 31.5}
        for path in image_paths
    ]
    expected_sql = f"""
        SELECT image_id AS image_path, det_idx, {", ".join(DISPLAY_COLUMNS)}
        FROM meal_log LEFT JOIN ({MEAL_LOG_ITEMS_SQL}) USING (image_id)"""
    args = (
        photo_root,
        *read_inputs(spark, data_dir, "class_names", "food_catalogue"),
        f"{tmp_path}/overlays",
    )
    input_dir = prepare_input_tables(
        tmp_path, data_dir, meal_log=meal_log_rows, detections=detections
    )
    assert_matches_sql(analyze_folder(*args, plate_cm=31.5), expected_sql, input_dir)
    with pytest.raises(ValueError, match="10 to 50"):
        analyze_folder(*args, plate_cm=50.1)


def test_upload_outcomes_match_sql(spark, data_dir, tmp_path):
    uploads = read_sample_rows(data_dir, "uploads")
    decoded_images = decode_with_jvm(
        spark,
        tmp_path / "decoded",
        {str(row["upload_id"]): row["content"] for row in uploads},
    )
    plate_diameters = {
        str(row["upload_id"]): row["plate_diameter_cm"] for row in uploads
    }
    meal_log_rows = [
        (upload_id, None, None, upload_id, plate_diameters[upload_id])
        for upload_id in decoded_images
    ]
    detection_rows = colour_key_detections(
        decoded_images, read_sample_rows(data_dir, "class_names")
    )
    expected_sql = f"""
        SELECT upload_id,
               CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                    WHEN upload_id::VARCHAR NOT IN (SELECT image_id FROM meal_log) THEN 'error'
                    WHEN count(det_idx) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
               count(det_idx) AS n_items, coalesce(sum(calories), 0) AS calories
        FROM ({UPLOAD_VALIDATION_SQL})
        LEFT JOIN ({MEAL_LOG_ITEMS_SQL}) ON image_id = upload_id::VARCHAR AND reject_reason IS NULL
        GROUP BY upload_id, reject_reason"""
    input_dir = prepare_input_tables(
        tmp_path,
        data_dir,
        meal_log=meal_log_rows,
        detections=detection_rows,
        uploads=uploads,
    )
    assert_matches_sql(
        stream_upload_nutrition(spark, data_dir), expected_sql, input_dir
    )


def test_calibration_scales_area_by_measured_plate_diameter(spark, data_dir, pictures):
    areas_sql = f"SELECT image_path, sum({sql.shoelace_area()}) AS area FROM detections WHERE model_name = 'best_1'"
    cursor = connect_duckdb(data_dir).execute(
        f"""SELECT image_id, image_path, {sql.PLATE_DIAMETER}, coalesce(area, 0)
            FROM meal_log LEFT JOIN ({areas_sql} AND {sql.CONFIDENCE_FILTER} GROUP BY 1) USING (image_path)"""
    )
    expected = []
    for image_id, path, plate_cm, area in cursor.fetchall():
        if path in pictures:
            white_pixels = np.argwhere(pictures[path].min(axis=2) >= 230)
            plate_px = (
                8 * int(np.ptp(white_pixels, axis=0).max() + 1)
                if len(white_pixels)
                else None
            )
            calibrated_area = plate_px and area * (plate_cm / plate_px) ** 2
            expected.append(
                (
                    image_id,
                    path,
                    plate_px,
                    area,
                    area * (plate_cm / 500) ** 2,
                    calibrated_area,
                )
            )
    assert_rows_equal(queries.calibrate_plate_scale(spark, data_dir), expected)


def test_photo_listing_filters_by_filename_only(spark, tmp_path):
    included = {
        "_a b+c%20.PNG": b"x",
        ".hidden.jpeg": b"y",
        "empty.jpg": b"",
        "昼食 [1]:*.Jpg": b"z",
    }
    excluded = {
        "notes.txt": b"",
        "png": b"",
        "old.png/inner.png": b"",
        "old.png/deeper/more.png": b"",
    }
    root = write_files(
        tmp_path,
        {
            f"data/images/{name}": content
            for name, content in (included | excluded).items()
        },
    )
    photos_df = read_photo_folder(spark, root).select("image_path", "content")
    assert_rows_equal(
        photos_df,
        [(f"data/images/{name}", content) for name, content in included.items()],
    )
    assert_rows_equal(
        list_files(spark, root, "data", recursive=True),
        [(f"data/images/{name}",) for name in included | excluded],
    )
    assert read_photo_folder(spark, f"{root}/missing").isEmpty()


def test_filenames_exceeding_filesystem_limit_round_trip(spark, tmp_path):
    files = {
        f"data/images/{'昼' * 190}.png": b"long",
        f"data/images/{'昼' * 189}.png": b"as long",
    }
    assert store_files(make_photo_table(spark, files), str(tmp_path)).count() == 2
    assert_rows_equal(
        read_photo_folder(spark, str(tmp_path)).select("image_path", "content"),
        files.items(),
    )


def test_overlay_export_counts_widely_separated_duplicates_once(spark, tmp_path):
    paths_df = spark.range(4200, numPartitions=1).selectExpr(
        "concat(id % 4150, '.png') AS image_path", "1 AS width"
    )
    overlays_df = paths_df.selectExpr(
        "*",
        "concat('drawn/', image_path) AS annotated_path",
        "binary(image_path) AS content",
    )
    assert export_overlays(overlays_df, str(tmp_path)) == 4150
    written_files = {
        file.name: file.read_text() for file in (tmp_path / "drawn").iterdir()
    }
    assert written_files == {f"{i}.png": f"{i}.png" for i in range(4150)}


def test_read_files_returns_null_for_path_traversal_and_invalid_paths(spark, tmp_path):
    write_files(tmp_path, {"outside.png": b"private", "root/a/b.png": b"photo"})
    invalid_paths = [
        "../outside.png",
        f"{tmp_path}/outside.png",
        "a",
        "a//b.png",
        "a/b.png/c",
        "a/b.png ",
        "",
        "a\0",
        "x" * 5000,
    ]
    paths_df = table(
        spark, "photos", [(path,) for path in ["a/b.png", *invalid_paths]]
    ).select("image_path")
    result_df = read_files(paths_df, f"{tmp_path}/root").select("image_path", "content")
    assert_rows_equal(
        result_df, [("a/b.png", b"photo"), *((path, None) for path in invalid_paths)]
    )
