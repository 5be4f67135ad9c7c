"""Tests for the CSV meal log, upload ingestion and the trial log. Malformed lines are synthetic test data."""

import csv
import gzip

import pytest
from pyspark.sql import functions as F

from mealspark.jobs.ingest import validate_log_folder, take_in_uploads
from mealspark.operators.uploads import assign_photos
from mealspark.sources.meal_log import (
    infer_meal_log,
    list_log_files,
    read_meal_log,
    parse_log_files,
    write_meal_log,
)
from tests.builders import NAN, at, table, write_files
from tests.comparison import assert_rows_equal
from tests.odd_rows import DST_GAP_TIME

HEADER = "image_id,user_id,timestamp,image_path,plate_diameter_cm"
NOON = at("2025-06-02 12:00:00")


def test_meal_log_round_trip_is_lossless(spark, tmp_path):
    texts = [
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash\\",
        "two\nlines",
        "cr\rlf\r\n",
        "#x",
        "昼食 🥣",
    ]
    texts += ["null", "x" * 9000]
    diameters = [
        0.0,
        -26.0,
        NAN,
        None,
        1e-7,
        1e21,
        float("inf"),
        0.1 + 0.2,
        26.0,
        26.0,
        26.0,
    ]
    rows = [
        (text, text, at(DST_GAP_TIME), text, diameter)
        for text, diameter in zip(texts, diameters, strict=True)
    ]
    rows += [("", "", None, "", None), (None,) * 5]
    write_meal_log(table(spark, "meal_log", rows), str(tmp_path))
    assert_rows_equal(read_meal_log(spark, str(tmp_path)), rows)


def test_files_have_headers_and_overwrite_removes_existing_rows(spark, tmp_path):
    for image_id, overwrite in (("old", False), ("new", True), ("more", False)):
        write_meal_log(
            table(spark, "meal_log", [(image_id, "a, b", NOON, "é.png", 26.5)]),
            str(tmp_path),
            overwrite,
        )
    files = [
        list(csv.reader(path.read_text("utf-8").splitlines()))
        for path in tmp_path.glob("*.csv")
    ]
    assert all(lines[0] == HEADER.split(",") for lines in files)
    assert sorted(line for lines in files for line in lines[1:]) == [
        [image_id, "a, b", "2025-06-02 12:00:00", "é.png", "26.5"]
        for image_id in ("more", "new")
    ]


@pytest.mark.parametrize("read", [read_meal_log, infer_meal_log])
def test_reads_crlf_line_endings(spark, tmp_path, read):
    write_files(
        tmp_path,
        {
            "log.csv": f"{HEADER}\r\nIMG_1,USER_1,2025-06-02 12:00:00,a – b.png,27.1\r\n".encode()
        },
    )
    assert_rows_equal(
        read(spark, str(tmp_path)), [("IMG_1", "USER_1", NOON, "a – b.png", 27.1)]
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    reordered = '\ufeffuser_id,"image_id",note,plate_diameter_cm,image_path,timestamp'
    files = {
        "día 1+2%.csv": f"{reordered}\nu,1,ignored,26,a.png,2025-06-02 12:00:00\n{HEADER}\n2,v,,b.png,".encode(),
        "packed.csv.gz": gzip.compress(f"{HEADER}\n3,w,,c.png,24\n".encode()),
    }
    expected = [
        ("1", "u", NOON, "a.png", 26.0),
        ("2", "v", None, "b.png", None),
        ("3", "w", None, "c.png", 24.0),
    ]
    assert_rows_equal(read_meal_log(spark, write_files(tmp_path, files)), expected)


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    lines = [
        "user_id,image_id,timestamp,image_path,plate_diameter_cm",
        *(f'"u, v",{i},,a.png,26' for i in range(2000)),
    ]
    parsed_df = parse_log_files(
        list_log_files(
            spark, write_files(tmp_path, {"log.csv": "\r\n".join(lines).encode()})
        )
    )
    rows = parsed_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((int(row.image_id), row.user_id) for row in rows) == [
        (i, "u, v") for i in range(2000)
    ]
    assert len({row.task for row in rows}) >= 5


def test_split_file_yields_same_records_as_gzipped_copy(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    header = f"{HEADER}\n".encode()
    reordered_header = b"user_id,image_id,timestamp,image_path,plate_diameter_cm\n"
    # The invalid bytes and malformed records are synthetic test data.
    body = b'1,u\xff\xe2\x82,,a\rb.png,26\r\n\n2,plate_diameter_cm,,5" plate,\n3,"u"x,,a.png,26\n4,u,,a.png,cm\r\r\n'
    files = {
        "día [1] {a,b}*+%20.csv": b"\xef\xbb\xbf" + header + body + header + body,
        "12:00.csv": header + body,
        "late header.csv": body + header + body,
        "changed header.csv": header + body + reordered_header + body,
        "line break.csv": header + body + b'5,"two\nlines",,a.png,26\n' + body,
        "empty.csv": b"",
    }
    gzipped_files = {
        f"{name}.gz": gzip.compress(content) for name, content in files.items()
    }
    expected = parse_log_files(
        list_log_files(spark, write_files(tmp_path / "packed", gzipped_files))
    ).collect()
    assert len(expected) == 37
    parsed_df = parse_log_files(
        list_log_files(spark, write_files(tmp_path / "plain", files))
    )
    assert_rows_equal(
        parsed_df, [(name.removesuffix(".gz"), *values) for name, *values in expected]
    )


def test_malformed_records_are_quarantined_without_losing_valid_records(
    spark, tmp_path
):
    lines = {
        '1,"unclosed,,a.png,26': "bad_fields",
        "2,u,,a.png,26": None,
        '3,"two\n\nlines",,a.png,26': None,
        '4,u,,a.png,"12,5"': "bad_plate",
        "5,u,,a.png,40 cm": "bad_plate",
        HEADER: None,
        "6,u,2025-04-31 08:00:00,a.png,26": "bad_time",
        '7,u,,a.png,"26': "bad_fields",
        "8,u,,a.png,26": None,
    }
    log_dir = write_files(
        tmp_path / "log",
        {"a.csv": "\r\n".join([HEADER, *lines]).encode(), "b.csv": b"9,u,,a.png,26"},
    )
    meals_df = read_meal_log(spark, log_dir, f"{tmp_path}/bad")
    assert_rows_equal(
        meals_df.select("image_id", "user_id"),
        [("2", "u"), ("3", "two\n\nlines"), ("8", "u")],
    )
    expected_rejects = [
        ("a.csv", reason, line) for line, reason in lines.items() if reason
    ]
    expected_rejects.append(("b.csv", "no_header", "9,u,,a.png,26"))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad").drop("load_id"), expected_rejects
    )
    with pytest.raises(ValueError, match="malformed record"):
        read_meal_log(spark, log_dir)


def test_invalid_lines_are_quarantined_with_first_reject_reason(spark, tmp_path):
    accepted = {
        'a,"b, ""c""",2025-06-02 12:00:00, d ,-26.5': (
            "a",
            'b, "c"',
            NOON,
            " d ",
            -26.5,
        ),
        ',"",,,': (None,) * 5,
        f'a,"{"x" * 50_000}","2025-06-02 12:00:00",5" plate,"0"': (
            "a",
            "x" * 50_000,
            NOON,
            '5" plate',
            0.0,
        ),
    }
    rejected = {
        " ": "bad_fields",
        "a,b,None,d": "bad_fields",
        "a,b,,d,26,": "bad_fields",
        'a,"b,,d,26': "bad_fields",
        'a,b,,d,"26': "bad_fields",
        "a,b,2025-04-31 08:15:00,d,25 cm": "bad_time",
        'a,b,,d,"26,5"': "bad_plate",
        "a,b,,d,2e1": "bad_plate",
        "a,b,,d,26.": "bad_plate",
        "a,b,,d,２６": "bad_plate",
    }
    name = "día 1+2%.csv"
    log_dir = write_files(
        tmp_path / "log",
        {name: "\r\n".join([HEADER, *accepted, "", HEADER, *rejected]).encode()},
    )
    expected = [(name, *values, None, None) for values in accepted.values()]
    expected += [(name, *[None] * 5, reason, line) for line, reason in rejected.items()]
    assert_rows_equal(validate_log_folder(spark, log_dir, f"{tmp_path}/bad"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad"),
        [(name, reason, line) for line, reason in rejected.items()],
    )


def test_upload_ingestion_is_idempotent(spark, tmp_path):
    first_batch = [(1, None, NOON, "a.PNG", b"one", None)] * 2 + [
        (2, "u", NOON, "b.gif", b"two", 26.0)
    ]
    log_dir = f"{tmp_path}/log"
    rejected_dir = f"{tmp_path}/rejected"
    id_prefix, mtimes = "IMG_20250602_120000", set()
    for batch in (
        first_batch,
        [*first_batch, (3, "u", NOON, "c.jpg", b"", 10.0)],
        first_batch,
    ):
        take_in_uploads(
            table(spark, "uploads", batch), str(tmp_path), log_dir, rejected_dir
        )
        mtimes.add((tmp_path / f"data/images/{id_prefix}_1.jpg").stat().st_mtime_ns)
    assert len(mtimes) == 1 and spark.read.parquet(f"{log_dir}/_index/ids").count() == 2
    assert (tmp_path / "rejected/_files/2").read_bytes() == b"two"
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "data/images").iterdir()
    } == {
        f"{id_prefix}_1.jpg": b"one",
        f"{id_prefix}_3.jpg": b"",
    }
    assert_rows_equal(
        read_meal_log(spark, log_dir),
        [
            (
                f"{id_prefix}_1",
                "USER_101",
                NOON,
                f"data/images/{id_prefix}_1.jpg",
                26.0,
            ),
            (f"{id_prefix}_3", "u", NOON, f"data/images/{id_prefix}_3.jpg", 10.0),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(rejected_dir).select("upload_id", "reject_reason"),
        [(2, "bad_type")],
    )


def test_meal_log_is_not_written_when_photo_write_fails(spark, tmp_path):
    write_files(tmp_path, {"data": b"a file where the folder should be"})
    with pytest.raises(Exception, match="data/images"):
        uploads_df = table(spark, "uploads", [(1, "u", NOON, "a.png", b"one", 26.0)])
        take_in_uploads(
            uploads_df, str(tmp_path), f"{tmp_path}/log", f"{tmp_path}/rejected"
        )
    assert not list(tmp_path.glob("log/*.csv"))


def test_photos_are_assigned_round_robin_in_timestamp_order(spark):
    meals_df = table(
        spark,
        "meal_log",
        [(str(hour), "u", NOON.replace(hour=hour), "own.png") for hour in (9, 7, 8)],
    )
    assigned_df = assign_photos(
        meals_df, table(spark, "photos", [("b.png",), ("a.png",)])
    )
    assert_rows_equal(
        assigned_df.select("image_id", "image_path"),
        [("7", "a.png"), ("8", "b.png"), ("9", "a.png")],
    )
    assert_rows_equal(
        assign_photos(meals_df, table(spark, "photos", [])).select("image_path"),
        [(None,)] * 3,
    )
