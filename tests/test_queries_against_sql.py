"""Compare each predefined query with its reference SQL on sample tables extended with edge-case and random rows."""

import re

import pytest

from mealspark.plans import (
    audits,
    dashboard,
    diaries,
    foods,
    gallery,
    models,
    outlines,
    payloads,
    processing,
    steps,
    storage,
    streams,
    uploads,
)
from tests.builders import add_file, read_sample_rows
from tests.comparison import assert_matches_sql
from tests.odd_rows import EDGE_CASE_ROWS
from tests.random_rows import RandomRowGenerator

QUERIES = [
    (processing.process_meal_log, processing.MEAL_LOG_ITEMS_SQL),
    (processing.logged_calories_by_food, processing.LOGGED_CALORIES_BY_FOOD_SQL),
    (processing.replace_model_results, processing.MEAL_LOG_ITEMS_SQL),
    (processing.switch_model_results, processing.SWITCHED_MODEL_TOTALS_SQL),
    (processing.upsert_corrected_meals, processing.CORRECTED_MEAL_ITEMS_SQL),
    (processing.nutrition_as_of_meal_time, processing.ITEMS_AS_OF_MEAL_TIME_SQL),
    (steps.zip_detections, steps.ZIPPED_DETECTIONS_SQL),
    (steps.filter_confidence, steps.CONFIDENT_DETECTIONS_SQL),
    (steps.label_detections, steps.DETECTION_LABELS_SQL),
    (steps.lookup_nutrition, steps.DETECTION_FACTS_SQL),
    (steps.ingredients_text, steps.INGREDIENT_TEXTS_SQL),
    (steps.truncate_polygon, steps.TRUNCATED_OUTLINES_SQL),
    (steps.polygon_area, steps.OUTLINE_AREAS_SQL),
    (steps.default_plate, steps.PLATE_DIAMETERS_SQL),
    (steps.calibrate_area, steps.ITEM_AREAS_SQL),
    (steps.estimate_volume, steps.ITEM_VOLUMES_SQL),
    (steps.estimate_weight, steps.ITEM_WEIGHTS_SQL),
    (steps.scale_nutrients, steps.ITEM_NUTRIENTS_SQL),
    (steps.round_tenth, steps.ROUNDED_MEASURES_SQL),
    (steps.annotated_path, steps.OVERLAY_PATHS_SQL),
    (steps.timestamp_text, steps.TIME_TEXTS_SQL),
    (storage.write_meal_log, storage.WRITTEN_LOG_RECORDS_SQL),
    (storage.scan_results, storage.STORED_RESULTS_SQL),
    (storage.append_results, storage.STORED_RESULTS_SQL),
    (storage.rerun_append_results, storage.STATS_AFTER_RERUNS_SQL),
    (storage.clear_results, storage.STATES_WHILE_CLEARING_SQL),
    (storage.migrate_stored_results, storage.TYPED_RESULTS_SQL),
    (storage.undo_repeated_runs, storage.DEDUPLICATED_RERUNS_SQL),
    (storage.restate_stored_nutrients, storage.RESTATED_NUTRIENTS_SQL),
    (storage.merge_catalogue_changes, storage.MERGED_CATALOGUE_SQL),
    (uploads.ingest_uploads, uploads.INGESTED_UPLOADS_SQL),
    (uploads.validate_uploads, uploads.UPLOAD_VALIDATION_SQL),
    (uploads.upload_identity, uploads.UPLOAD_IDS_SQL),
    (uploads.resubmitted_uploads, uploads.RESUBMISSIONS_SQL),
    (uploads.assign_images, uploads.TRIAL_LOG_SQL),
    (payloads.explode_items, payloads.DELIVERED_OBJECTS_SQL),
    (payloads.flatten_items, payloads.DELIVERED_RESULT_ROWS_SQL),
    (payloads.items_from_json, payloads.PARSED_RESULT_ROWS_SQL),
    (payloads.conform_display_columns, payloads.DISPLAY_ROWS_SQL),
    (payloads.items_to_json, payloads.MEAL_JSON_SQL),
    (dashboard.nutrition_dashboard, dashboard.HEADLINE_METRICS_SQL),
    (dashboard.count_meals, dashboard.MEAL_COUNT_SQL),
    (dashboard.nutrient_totals, dashboard.NUTRIENT_TOTALS_SQL),
    (dashboard.avg_nutrition_density, dashboard.MEAN_SCORE_SQL),
    (dashboard.calories_by_food, dashboard.CALORIES_BY_FOOD_SQL),
    (dashboard.meal_summary, dashboard.MEAL_SUMMARY_SQL),
    (dashboard.format_metric, dashboard.MEAL_CAPTIONS_SQL),
    (dashboard.nutrition_rollup, dashboard.ROLLUP_SQL),
    (gallery.meal_gallery, gallery.FULL_GALLERY_SQL),
    (gallery.distinct_meals, gallery.DISTINCT_MEALS_SQL),
    (gallery.gallery_counts, gallery.PAGINATION_COUNTS_SQL),
    (gallery.gallery_page, gallery.SECOND_PAGE_SQL),
    (gallery.gallery_items, gallery.FIRST_PAGE_ITEMS_SQL),
    (gallery.meal_items, gallery.LAST_MEAL_ITEMS_SQL),
    (gallery.resolve_display_image, gallery.DISPLAY_IMAGES_SQL),
    (audits.audit_meal_log, audits.LOG_CHECKS_SQL),
    (audits.meals_without_items, audits.MEALS_WITHOUT_ITEMS_SQL),
    (audits.overlay_name_collisions, audits.OVERLAY_COLLISIONS_SQL),
    (audits.unused_photo_files, audits.UNUSED_FILES_SQL),
    (audits.catalogue_gaps, audits.CATALOGUE_GAPS_SQL),
    (diaries.user_daily_intake, diaries.DAILY_INTAKE_SQL),
    (diaries.user_rolling_intake, diaries.ROLLING_INTAKE_SQL),
    (diaries.user_top_foods, diaries.TOP_FOODS_SQL),
    (diaries.diet_quality_ranking, diaries.DIET_RANKING_SQL),
    (diaries.logging_streaks, diaries.STREAKS_SQL),
    (diaries.ingredient_exposure, diaries.INGREDIENT_EXPOSURE_SQL),
    (foods.weekly_food_trends, foods.WEEKLY_TRENDS_SQL),
    (foods.food_pairs, foods.FOOD_PAIRS_SQL),
    (foods.frequent_food_sets, foods.FREQUENT_SETS_SQL),
    (foods.portion_outliers, foods.PORTION_OUTLIERS_SQL),
    (models.compare_models, models.MODEL_COMPARISON_SQL),
    (models.confidence_sweep, models.THRESHOLD_SWEEP_SQL),
    (models.model_disagreement, models.MODEL_AGREEMENT_SQL),
    (models.model_average_precision, models.AVERAGE_PRECISION_SQL),
    (models.model_confusion_matrix, models.CONFUSION_MATRIX_SQL),
    (outlines.audit_outlines, outlines.OUTLINE_FAULTS_SQL),
    (outlines.suppress_overlapping_detections, outlines.SUPPRESSION_SQL),
    (outlines.consensus_detections, outlines.CONSENSUS_SQL),
    (streams.stream_calories_by_food, streams.PAYLOAD_FOOD_TOTALS_SQL),
    (streams.stream_hourly_logging, streams.HOURLY_LOGGING_SQL),
    (streams.stream_eating_sessions, streams.EATING_SESSIONS_SQL),
    (streams.stream_calorie_alerts, streams.CALORIE_ALERTS_SQL),
    (streams.stream_match_photos, streams.PHOTO_MATCHES_SQL),
]


@pytest.fixture(scope="module")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in EDGE_CASE_ROWS.items():
        add_file(input_dir, table_name, read_sample_rows(data_dir, table_name))
        add_file(input_dir, table_name, rows)
        add_file(
            input_dir, table_name, getattr(RandomRowGenerator(seed=0), table_name)()
        )
    return str(input_dir)


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql_without_cross_joins_or_row_udfs(
    spark, awkward_dir, query, sql
):
    result_df = query(spark, awkward_dir)
    assert_matches_sql(result_df, sql, awkward_dir)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
