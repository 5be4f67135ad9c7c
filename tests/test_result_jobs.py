"""Tests for the jobs that populate, correct and repair the result table, using data small enough to verify by hand."""

import pytest

from mealspark.errors import InvalidCatalogue, ModelUnavailable
from mealspark.jobs.corrections import merge_corrections
from mealspark.jobs.maintenance import (
    deduplicate_reruns,
    migrate_history,
    restate_history,
    update_catalogue,
)
from mealspark.jobs.meals import build_validated_items, process_log, switch_model
from mealspark.operators import gallery
from mealspark.schemas import DISPLAY_COLUMNS, HISTORY
from mealspark.sources.inputs import read_input, read_inputs
from mealspark.sources.results import ResultTable, read_results
from tests.builders import CATALOGUE, at, create_lookup_tables, make_rectangle, table
from tests.comparison import assert_rows_equal

NOON = at("2025-06-02 12:00:00")


@pytest.fixture
def inputs(spark):
    """Return the detections, class names and catalogue DataFrames."""
    detections = [
        ("best_1", "rice.png", 0, 0, 0.9, make_rectangle(0, 0, 100, 100)),
        ("best_1", "egg.png", 0, 1, 0.9, make_rectangle(0, 0, 300, 100)),
        ("best_1", "mystery.png", 0, 2, 0.9, make_rectangle(0, 0, 100, 100)),
        ("best_2", "rice.png", 0, 0, 0.9, make_rectangle(0, 0, 100, 100)),
    ]
    return table(spark, "detections", detections), *create_lookup_tables(spark)


@pytest.fixture
def meals(spark):
    rows = [
        ("1", "u", NOON, "rice.png", 26.0),
        ("2", "u", NOON, "egg.png", 24.0),
        ("3", "u", None, "mystery.png"),
    ]
    return table(spark, "meal_log", rows)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "results")


def test_portions_match_hand_calculated_values(meals, inputs, target):
    # Calories use the unrounded weight: 82.944 g of egg gives 128.6 kcal, not 128.5. Rice has no sugars of its own.
    expected = [
        ("Rice", 43.3, 54.1, 1.3, 0.2, 10.8, 0.0, 0.0, 0.2, 70.0, "rice, water"),
        ("egg", 82.9, 128.6, 10.0, 8.3, 0.8, 0.8, 306.9, 0.0, 88.0, ""),
        ("mystery", 27.0, 27.0, 0.5, 0.3, 4.1, 0.5, 0.0, 0.3, 50.0, "unlisted"),
    ]
    assert_rows_equal(
        process_log(meals, *inputs, target).read().select(*DISPLAY_COLUMNS), expected
    )


def test_unknown_model_fails_before_writing(meals, inputs, target, tmp_path):
    with pytest.raises(ModelUnavailable, match="Unknown model"):
        process_log(meals, *inputs, target, "best_9")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("rows", "fault"),
    [
        (CATALOGUE[1:], "no 'default'"),
        ([], "no 'default'"),
        ([*CATALOGUE, CATALOGUE[1]], "'rice' is repeated"),
        ([*CATALOGUE, ("air", None)], "'air' has no density"),
        ([*CATALOGUE, ("Leek", 1.0)], "'Leek' is not a key in lower case"),
    ],
)
def test_invalid_catalogue_fails_before_writing(
    spark, meals, inputs, target, tmp_path, rows, fault
):
    with pytest.raises(InvalidCatalogue, match=fault):
        process_log(meals, *inputs[:2], table(spark, "food_catalogue", rows), target)
    assert not list(tmp_path.iterdir())


def test_read_results_returns_only_active_model(spark, meals, inputs, target):
    def read_food_items():
        return sorted(row.food_item for row in read_results(spark, target).collect())

    process_log(meals, *inputs, target)
    process_log(meals, *inputs, target, "best_2")
    assert read_food_items() == ["Rice", "egg", "mystery"]
    switch_model(meals, *inputs, target, "best_2")
    assert read_food_items() == ["egg"]
    switch_model(meals.limit(0), *inputs, target, "best_1")
    assert read_food_items() == []
    assert ResultTable(spark, target).clear() and spark.read.parquet(target).isEmpty()


def test_merge_keeps_latest_version_regardless_of_arrival_order(
    spark, meals, inputs, target
):
    def apply_corrections(*versions):
        corrections_df = table(
            spark,
            "meal_log",
            [("1", "u", at(timestamp), path, 26.0) for timestamp, path in versions],
        )
        return sorted(
            row.food_item
            for row in merge_corrections(corrections_df, *inputs, target)
            .read()
            .collect()
        )

    process_log(meals, *inputs, target)
    assert apply_corrections(("2025-06-02 11:00:00", "mystery.png")) == [
        "Rice",
        "egg",
        "mystery",
    ]
    assert apply_corrections(("2025-06-02 13:00:00", "egg.png")) == [
        "egg",
        "egg",
        "mystery",
    ]
    assert apply_corrections(("2025-06-02 13:00:00", "egg.png")) == [
        "egg",
        "egg",
        "mystery",
    ]
    assert apply_corrections(("2025-06-02 15:00:00", "empty.png")) == ["egg", "mystery"]
    assert apply_corrections(("2025-06-02 14:00:00", "rice.png")) == ["egg", "mystery"]


def test_single_correction_rewrites_only_affected_data_file(spark, inputs, target):
    meals_df = table(
        spark, "meal_log", [(str(i), None, NOON, "rice.png", 26.0) for i in range(200)]
    )
    items_table = ResultTable(spark, target).of_model("best_1")
    items_table.append(
        build_validated_items(meals_df, *inputs, "best_1").repartition(10)
    )
    files_before = set(items_table.file_sizes())
    correction_df = table(
        spark, "meal_log", [("7", None, at("2025-06-02 13:00:00"), "egg.png", 26.0)]
    )
    merged_df = merge_corrections(correction_df, *inputs, target).read()
    assert_rows_equal(
        merged_df.groupBy("food_item").count(), [("Rice", 199), ("egg", 1)]
    )
    assert (
        len(files_before) == 10
        and len(files_before - set(items_table.file_sizes())) == 1
    )


def test_gallery_paginates_result_table_by_meal_time(spark, meals, inputs, target):
    items_df = gallery.with_gallery_columns(process_log(meals, *inputs, target).read())
    page_df = gallery.gallery_page(items_df, shown=1, page_size=1)
    page_items_df = gallery.gallery_items(page_df, items_df).select(
        "entry_no", "time_text", "food_item", "remaining", "next_size"
    )
    assert_rows_equal(page_items_df, [(2, "2025-06-02 12:00:00", "Rice", 1, 1)])
    assert gallery.gallery_page(items_df, shown=3).isEmpty()
    assert gallery.get_meal_items(items_df, "no such meal").isEmpty()


def test_migration_is_idempotent_and_partitions_by_date(spark, tmp_path, target):
    history_df = table(
        spark,
        "nutrition_history",
        [(1, "a", "u", "2025-03-03 23:59:59"), (2, "b", "u", "None")],
    )
    expected = migrate_history(history_df, target).collect()
    assert_rows_equal(migrate_history(history_df, target), expected)
    assert_rows_equal(
        spark.read.parquet(f"{target}/meal_date=2025-03-03").select("row_id"), [(1,)]
    )


def test_deduplicate_reruns_keeps_identical_items_within_run_and_is_idempotent(
    spark, target
):
    stored_items = (
        [("twice", "a")] * 4
        + [("twice", "b")] * 2
        + [("once", "a")] * 2
        + [("once", "b")]
        + [(None, None)] * 3
    )
    rows = [
        {"row_id": i, "image_id": image_id, "food_item": food}
        for i, (image_id, food) in enumerate(stored_items)
    ]
    deduplicated_df = deduplicate_reruns(
        table(spark, "nutrition_history", rows), target
    )
    assert_rows_equal(
        deduplicated_df.select("row_id", "n_runs"),
        [(0, 2), (1, 2), (4, 2), (6, 1), (7, 1), (8, 1), (9, 3)],
    )
    assert deduplicate_reruns(deduplicated_df, target).count() == 7


def test_restate_history_is_idempotent(spark, small_data_dir, target):
    history_df, catalogue_df = read_inputs(
        spark, small_data_dir, "nutrition_history", "food_catalogue"
    )
    restated_df = restate_history(history_df, catalogue_df, target)
    expected = restated_df.select(*HISTORY.names).collect()
    assert_rows_equal(
        restate_history(restated_df, catalogue_df, target).select(*HISTORY.names),
        expected,
    )


def test_update_catalogue_is_idempotent_and_quarantines_invalid_changes(
    spark, small_data_dir, tmp_path, target
):
    changes_df = read_input(spark, small_data_dir, "catalogue_changes")
    quarantine_path = f"{tmp_path}/refused"
    updated_df = update_catalogue(
        read_input(spark, small_data_dir, "food_catalogue"),
        changes_df,
        target,
        quarantine_path,
    )
    expected = updated_df.collect()
    assert_rows_equal(
        update_catalogue(updated_df, changes_df, target, quarantine_path), expected
    )
    reasons = {
        row.reject_reason for row in spark.read.parquet(quarantine_path).collect()
    }
    assert reasons == {
        "no_time",
        "no_key",
        "deletes_default",
        "unknown_kind",
        "bad_number",
        "no_density",
    }
