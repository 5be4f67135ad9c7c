"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from mealspark.distributed.joins import filter_by_keys
from mealspark.jobs.photos import pack_photos
from mealspark.operators import diaries, gallery
from mealspark.plans import audits as audit_queries
from mealspark.plans import photos, processing, uploads
from mealspark.sources.inputs import read_input
from tests.builders import table


def get_executed_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString()


def assert_shuffles_no_content(df: DataFrame) -> None:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "content" in columns for columns in exchange_inputs
    )


def test_item_query_uses_pruned_scans_and_native_expressions(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(processing.logged_calories_by_food(spark, data_dir))
    assert (
        "EqualTo(model_name,best_1)" in plan and "GreaterThan(confidence,0.25)" in plan
    )
    assert "ReadSchema: struct<image_path:string,plate_diameter_cm:double>" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_meal_lookup_uses_predicate_pushdown(spark, data_dir):
    history_df = read_input(spark, data_dir, "nutrition_history")
    assert "EqualTo(image_id,IMG_1)" in get_executed_plan(
        gallery.get_meal_items(history_df, "IMG_1")
    )


@pytest.mark.parametrize(
    "query",
    [
        audit_queries.unused_photo_files,
        audit_queries.audit_meal_log,
        uploads.validate_uploads,
        photos.isolate_failures,
    ],
)
def test_photo_content_is_not_shuffled(spark, data_dir, configure, query):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_shuffles_no_content(query(spark, data_dir))


def test_gallery_page_and_count_reuse_exchange(spark, data_dir):
    assert "ReusedExchange" in get_executed_plan(
        gallery.gallery_page(read_input(spark, data_dir, "nutrition_history"))
    )


def test_small_key_set_uses_predicate_pushdown_instead_of_join(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    meals_df = read_input(spark, data_dir, "meal_log")
    plan = get_executed_plan(
        filter_by_keys(
            meals_df, table(spark, "photos", [("a.png",), ("b.png",)]), "image_path"
        )
    )
    assert re.search(r"PushedFilters: .*In\(image_path", plan) and "Join" not in plan


@pytest.mark.parametrize("report", [gallery.meal_gallery, diaries.diet_quality_ranking])
def test_global_row_numbering_avoids_window_operator(spark, data_dir, report):
    assert "Window" not in get_executed_plan(
        report(read_input(spark, data_dir, "nutrition_history"))
    )
