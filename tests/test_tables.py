"""Tests for table storage: appends, clearing, safe overwrites and recovery from interrupted rewrites."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mealspark.jobs.compaction import compact
from mealspark.operators.dashboard import build_headline_metrics
from mealspark.schemas import DATE, ITEMS, LONG, MEAL_LOG, record
from mealspark.sources import folders
from mealspark.sources.inputs import save_bucketed
from mealspark.sources.loads import LoadTable
from mealspark.sources.meal_log import read_meal_log, write_meal_log
from mealspark.sources.results import ResultTable, read_results
from mealspark.sources.tables import PartitionedTable, save_table, create_local_df
from tests.comparison import assert_rows_equal

DAILY_SCHEMA = record(id=LONG, amount=LONG, day=DATE)


@pytest.fixture
def loads(spark, tmp_path) -> LoadTable:
    return LoadTable(spark, str(tmp_path / "a table"), record(id=LONG))


@pytest.fixture
def days(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path / "days"), DAILY_SCHEMA, "day")
    table.upsert(
        "first", make_daily_df(spark, (1, 10, 1), (2, 20, 1), (3, 30, 2)), ["id"]
    )
    return table


def make_daily_df(spark, *rows):
    return create_local_df(
        spark,
        (
            {"id": row_id, "amount": amount, "day": date(2025, 6, day)}
            for row_id, amount, day in rows
        ),
        DAILY_SCHEMA,
    )


def make_failing_df(spark):
    """Return a DataFrame of IDs whose last task fails after the other tasks have written their output."""
    failing_id_col = (
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("disk full"))
        .alias("id")
    )
    return spark.range(100, numPartitions=50).select(failing_id_col)


def save_by_day(rows, path):
    daily_df = rows.withColumns({"amount": F.col("id"), "day": F.lit(date(2025, 6, 1))})
    PartitionedTable(rows.sparkSession, path, DAILY_SCHEMA, "day").replace(daily_df)


def save_in_buckets(rows, path):
    save_bucketed(rows, path, "id", 2)


def test_append_is_idempotent_only_for_named_loads(spark, loads):
    for _ in range(2):
        loads.append(spark.range(2), "monday")
        loads.append(spark.range(5, 6))
    assert_rows_equal(loads.read(), [(0,), (1,), (5,), (5,)])


def test_append_missing_skips_existing_keys(spark, loads):
    loads.append_missing(spark.range(2), ["id"])
    loads.append_missing(spark.range(1, 3), ["id"])
    assert_rows_equal(loads.read(), [(0,), (1,), (2,)])


@pytest.mark.parametrize("write", [LoadTable.append, LoadTable.replace])
def test_failed_write_preserves_existing_rows_without_partial_output(
    spark, loads, write
):
    loads.append(spark.range(1))
    with pytest.raises(PySparkException):
        write(loads, make_failing_df(spark))
    assert_rows_equal(loads.read(), [(0,)])


@pytest.mark.parametrize("save", [save_table, save_by_day, save_in_buckets])
def test_overwrite_preserves_previous_output_on_failure_and_archives_it_on_success(
    spark, tmp_path, save
):
    path = str(tmp_path / "día 1")
    save(spark.range(1), path)
    with pytest.raises(PySparkException):
        save(make_failing_df(spark), path)
    assert_rows_equal(spark.read.parquet(path).select("id"), [(0,)])
    save(spark.range(5, 7), path)
    assert_rows_equal(spark.read.parquet(path).select("id"), [(5,), (6,)])
    (archive_dir,) = (tmp_path / "día 1" / "_retired").iterdir()
    assert_rows_equal(spark.read.parquet(str(archive_dir)).select("id"), [(0,)])
    assert (tmp_path / "día 1" / "_SUCCESS").exists()


def test_failed_overwrite_preserves_meal_log(spark, tmp_path):
    meals_df = create_local_df(spark, [{"image_id": "kept"}], MEAL_LOG)
    write_meal_log(meals_df, str(tmp_path))
    failing_df = make_failing_df(spark).selectExpr("string(id) AS image_id")
    with pytest.raises(PySparkException, match="disk full"):
        write_meal_log(
            meals_df.unionByName(failing_df, allowMissingColumns=True),
            str(tmp_path),
            replace=True,
        )
    assert_rows_equal(
        read_meal_log(spark, str(tmp_path)).select("image_id"), [("kept",)]
    )


def test_replace_can_read_from_target_and_allows_load_name_reuse(spark, loads):
    loads.append(spark.range(3), "monday")
    loads.replace(loads.read().filter("id > 1"))
    loads.append(spark.range(1), "monday")
    assert_rows_equal(spark.read.parquet(loads.path).select("id"), [(0,), (2,)])


def test_compaction_merges_small_files_idempotently_and_replay_adds_no_duplicates(
    spark, loads
):
    large_df = spark.range(5000, numPartitions=1).select(F.xxhash64("id").alias("id"))
    loads.append(large_df.union(spark.range(1)), "mixed")
    for batch_id in (1, 2):
        loads.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    original_rows = loads.read().collect()
    original_sizes = loads.file_sizes()
    assert compact(loads, target_bytes=50_000) == (len(original_sizes), 2)
    compacted_sizes = loads.file_sizes()
    assert (
        max(original_sizes, key=original_sizes.get) in compacted_sizes
        and len(loads.read().inputFiles()) == 2
    )
    assert (
        compact(loads, target_bytes=50_000) == (2, 2)
        and loads.file_sizes() == compacted_sizes
    )

    loads.append(spark.range(3, 4), "batch-3")
    assert compact(loads, target_bytes=50_000)[1] == 2
    for batch_id in (1, 3):
        loads.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert_rows_equal(
        spark.read.parquet(loads.path).select("id"), [*original_rows, (3,)]
    )


@pytest.mark.parametrize("n_moves", [0, 1, 2])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, loads, monkeypatch, n_moves
):
    for row_id in range(3):
        loads.append(spark.range(row_id, row_id + 1))
    original_move = folders.move
    allowed_moves = iter(range(n_moves))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            folders, "move", lambda *args: (next(allowed_moves), original_move(*args))
        )
        compact(loads)
    assert_rows_equal(loads.read(), [(0,), (1,), (2,)])
    loads.append(spark.range(3, 4))
    assert_rows_equal(
        spark.read.parquet(loads.path).select("id"), [(0,), (1,), (2,), (3,)]
    )


def test_swap_rejects_row_count_mismatch(spark, loads):
    loads.append(spark.range(2))
    with pytest.raises(RuntimeError, match="1 rows were written for 2"):
        loads.swap(loads.file_sizes(), spark.range(1), "compacted", same_count=True)
    assert_rows_equal(loads.read(), [(0,), (1,)])


def test_swap_rejects_files_replaced_by_concurrent_replay(spark, loads):
    loads.append(spark.range(2), "monday")
    stale_files = loads.file_sizes()
    loads.append(spark.range(2), "monday")
    with pytest.raises(RuntimeError, match="Another job"):
        loads.swap(stale_files, spark.range(2), "corrected")
    assert_rows_equal(loads.read(), [(0,), (1,)])


def test_clear_preserves_schema_and_does_not_create_missing_table(
    spark, loads, tmp_path
):
    assert not loads.clear() and not list(tmp_path.iterdir())
    loads.append(spark.range(3))
    assert loads.clear() and loads.exists()
    cleared_df = spark.read.parquet(loads.path)
    assert cleared_df.count() == 0 and cleared_df.dtypes[0] == ("id", "bigint")


def test_clearing_results_resets_merged_versions_and_archives_rows(spark, tmp_path):
    results = ResultTable(spark, str(tmp_path))
    results.append(create_local_df(spark, [{"image_id": "A"}], ITEMS), "best_1")
    results.merged_versions("best_1").append(
        create_local_df(spark, [{"image_id": "A"}], MEAL_LOG)
    )
    assert (
        results.clear()
        and results.read().isEmpty()
        and results.merged_versions("best_1").read().isEmpty()
    )
    (archive_dir,) = (tmp_path / "model=best_1" / "_retired").iterdir()
    assert_rows_equal(spark.read.parquet(str(archive_dir)).select("image_id"), [("A",)])


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.tex").write_text("only copy")
    for replace in (
        LoadTable(spark, str(tmp_path), record(id=LONG)).replace,
        lambda df: save_table(df, str(tmp_path)),
    ):
        with pytest.raises(FileExistsError, match="thesis.tex"):
            replace(spark.range(1))
    assert (tmp_path / "thesis.tex").exists()


def test_save_table_can_overwrite_its_source(spark, tmp_path):
    path = str(tmp_path / "día 1")
    saved_df = save_table(spark.range(4), path)
    assert_rows_equal(save_table(saved_df.filter("id > 1"), path), [(2,), (3,)])


def test_append_rejects_path_traversal_in_load_name(spark, loads):
    with pytest.raises(ValueError, match="must start with"):
        loads.append(spark.range(1), "x/../../elsewhere")


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, days):
    unaffected_files = set(
        days.scan(["2025-06-02"]).select(F.input_file_name()).first()
    )
    days.upsert("second", make_daily_df(spark, (1, 11, 1), (4, 40, 3)), ["id"])
    days.upsert("second", make_daily_df(spark, (1, 99, 1)), ["id"])
    assert_rows_equal(days.read(), [(1, 11), (2, 20), (3, 30), (4, 40)])
    assert unaffected_files <= set(days.scan().inputFiles())


def test_rewrite_can_empty_a_partition(spark, days):
    days.rewrite(
        "second", ["2025-06-01", "2025-06-02"], make_daily_df(spark, (3, 30, 1))
    )
    assert_rows_equal(days.scan(), [(3, 30, date(2025, 6, 1))])


@pytest.mark.parametrize("n_moves", range(6))
def test_interrupted_rewrite_is_atomic(spark, days, monkeypatch, n_moves):
    original_move = folders.move
    allowed_moves = iter(range(n_moves))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            folders, "move", lambda *args: (next(allowed_moves), original_move(*args))
        )
        days.rewrite(
            "second",
            ["2025-06-01", "2025-06-02", "2025-06-05"],
            make_daily_df(spark, (1, 11, 1), (5, 50, 5)),
        )
    assert days.begin("second") == (n_moves == 0)
    assert_rows_equal(
        days.read(), [(1, 11), (5, 50)] if n_moves else [(1, 10), (2, 20), (3, 30)]
    )


def test_rewrite_archives_replaced_partitions(spark, days, tmp_path):
    days.rewrite("second", ["2025-06-01"], make_daily_df(spark, (1, 11, 1)))
    (archive_dir,) = tmp_path.glob("days/_retired/*/replaced")
    assert_rows_equal(
        spark.read.parquet(str(archive_dir)).select("id", "amount"), [(1, 10), (2, 20)]
    )


def test_rewrite_rejects_rows_outside_target_partitions(spark, days):
    with pytest.raises(ValueError, match="2025-06-02"):
        days.rewrite(
            "second", ["2025-06-01"], make_daily_df(spark, (1, 11, 1), (4, 40, 2))
        )
    assert days.begin("second")
    assert_rows_equal(days.read(), [(1, 10), (2, 20), (3, 30)])


@pytest.mark.parametrize("name", ["missing", "."])
def test_dashboard_shows_no_data_for_missing_or_empty_table(spark, tmp_path, name):
    metrics = {
        row.metric: row[1:]
        for row in build_headline_metrics(
            read_results(spark, str(tmp_path / name))
        ).collect()
    }
    assert metrics["meals"] == (0, "0") and metrics["calories"] == (0, "0.0")
    assert metrics["nutrition_density"] == (None, None)


def test_dashboard_treats_column_missing_from_legacy_schema_as_zero(spark, tmp_path):
    legacy_df = spark.range(2).select(
        F.lit("IMG_1").alias("image_id"), F.lit(617.25).alias("calories")
    )
    legacy_df.write.parquet(f"{tmp_path}/t")
    display_texts = {
        row.metric: row.display_text
        for row in build_headline_metrics(
            read_results(spark, f"{tmp_path}/t")
        ).collect()
    }
    assert (
        display_texts["meals"],
        display_texts["calories"],
        display_texts["sugars_g"],
    ) == ("1", "1,234.4", "0.0")
