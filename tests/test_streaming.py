"""Tests that streaming results match batch results despite out-of-order input and injected failures."""

import random
import time
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from mealspark.plans import streams
from mealspark.plans.processing import MEAL_LOG_ITEMS_SQL
from mealspark.sources.inputs import input_path, read_inputs, stream_input
from mealspark.sources.meal_log import write_meal_log
from mealspark.sources.results import ResultTable
from mealspark.sources.tables import PartitionedTable
from mealspark.streaming import alerts, matching, sessions
from mealspark.streaming.alerts import alert_table, follow_calorie_alerts
from mealspark.streaming.ledger import BatchLog
from mealspark.streaming.matching import follow_photo_matches, match_table
from mealspark.streaming.results import (
    start_meal_log_stream,
    start_meal_photo_stream,
    start_upload_stream,
)
from mealspark.streaming.sessions import follow_sessions, session_table
from mealspark.streaming.totals import (
    follow_food_totals,
    follow_hourly_logging,
    food_totals_table,
    hourly_table,
)
from tests.builders import (
    add_file,
    at,
    create_lookup_tables,
    make_rectangle,
    read_sample_rows,
    table,
)
from tests.comparison import assert_matches_sql, assert_rows_equal

STREAMS = {
    "food totals": (
        follow_food_totals,
        ["item_payloads"],
        food_totals_table,
        streams.PAYLOAD_FOOD_TOTALS_SQL,
    ),
    "hours": (
        follow_hourly_logging,
        ["meal_log"],
        hourly_table,
        streams.HOURLY_LOGGING_SQL,
    ),
    "sessions": (
        follow_sessions,
        ["meal_log"],
        session_table,
        streams.EATING_SESSIONS_SQL,
    ),
    "alerts": (
        follow_calorie_alerts,
        ["nutrition_history"],
        alert_table,
        streams.CALORIE_ALERTS_SQL,
    ),
    "matches": (
        follow_photo_matches,
        ["meal_log", "photos"],
        match_table,
        streams.PHOTO_MATCHES_SQL,
    ),
}


def get_input_batch(
    data_dir: str, table_name: str, batch_index: int, of: int
) -> list[dict]:
    rows = read_sample_rows(data_dir, table_name)
    random.Random(0).shuffle(rows)
    return rows[batch_index::of]


def data_file_names(directory: Path) -> set[str]:
    return {file.name for file in directory.rglob("part-*.parquet")}


def crash_after(
    patch_target: object, method_name: str, start_query: Callable[[], StreamingQuery]
) -> None:
    """Run a streaming query and inject a failure after ``method_name`` returns, before the batch is committed."""
    original = getattr(patch_target, method_name)

    def call_then_fail(*args):
        original(*args)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(patch_target, method_name, call_then_fail)
        start_query().awaitTermination()


@pytest.mark.parametrize(
    ("follow", "inputs", "stored", "sql"), STREAMS.values(), ids=STREAMS
)
def test_stream_matches_batch_despite_late_data_and_crashes(
    spark, small_data_dir, tmp_path, follow, inputs, stored, sql
):
    def write_batch(batch_index: int) -> None:
        for table_name in inputs:
            add_file(
                tmp_path,
                table_name,
                get_input_batch(small_data_dir, table_name, batch_index, of=3),
            )

    def start_query() -> StreamingQuery:
        return follow(
            *(stream_input(spark, str(tmp_path), table_name) for table_name in inputs),
            f"{tmp_path}/t",
            f"{tmp_path}/s",
        )

    write_batch(0)
    crash_after(PartitionedTable, "rewrite", start_query)
    write_batch(1)
    start_query().awaitTermination()
    write_batch(2)
    files_before = data_file_names(tmp_path)
    crash_after(PartitionedTable, "_move_partitions", start_query)
    start_query().awaitTermination()
    assert files_before < data_file_names(tmp_path)
    assert_matches_sql(stored(spark, f"{tmp_path}/t").read(), sql, small_data_dir)


def test_crash_between_batch_log_and_alert_writes_does_not_double_count(
    spark, tmp_path
):
    def write_item(row_id: int, calories: float) -> None:
        item = {
            "row_id": row_id,
            "user_id": "u",
            "time_text": "2025-04-01 12:00:00",
            "calories": calories,
        }
        add_file(tmp_path, "nutrition_history", [item])

    def start_query() -> StreamingQuery:
        items_df = stream_input(spark, str(tmp_path), "nutrition_history")
        return follow_calorie_alerts(items_df, f"{tmp_path}/t", f"{tmp_path}/s")

    write_item(1, 1500.0)
    crash_after(alerts, "_record", start_query)
    write_item(2, 600.0)
    start_query().awaitTermination()
    assert_rows_equal(
        alert_table(spark, f"{tmp_path}/t").read().select("row_id", "day_calories"),
        [(2, 2100.0)],
    )


def test_meal_log_stream_is_incremental_and_idempotent_on_replay(
    spark, small_data_dir, tmp_path
):
    log_path = f"{tmp_path}/log"
    target_path = f"{tmp_path}/results"
    lookup_dfs = read_inputs(spark, small_data_dir, "class_names", "food_catalogue")

    def write_batch(batch_index: int) -> None:
        write_meal_log(
            table(
                spark,
                "meal_log",
                get_input_batch(small_data_dir, "meal_log", batch_index, of=2),
            ),
            log_path,
        )
        add_file(
            tmp_path,
            "detections",
            get_input_batch(small_data_dir, "detections", batch_index, of=2),
        )

    def start_query() -> StreamingQuery:
        return start_meal_log_stream(
            log_path,
            input_path(str(tmp_path), "detections"),
            *lookup_dfs,
            target_path,
            f"{tmp_path}/state",
        )

    write_batch(0)
    start_query().awaitTermination()
    files_before = set(Path(target_path).rglob("*.parquet"))
    write_batch(1)
    add_file(
        tmp_path, "detections", get_input_batch(small_data_dir, "detections", 0, of=4)
    )
    crash_after(BatchLog, "record", start_query)
    start_query().awaitTermination()
    assert files_before < set(Path(target_path).rglob("*.parquet"))
    assert_matches_sql(
        ResultTable(spark, target_path).read(), MEAL_LOG_ITEMS_SQL, small_data_dir
    )


def test_running_stream_joins_meals_and_detections_in_either_arrival_order(
    spark, tmp_path
):
    def write_meal(name: str) -> None:
        write_meal_log(
            table(spark, "meal_log", [(name, "u", None, f"{name}.png")]),
            f"{tmp_path}/log",
        )

    def write_detections(*names: str) -> None:
        rows = [
            ("best_1", f"{name}.png", 0, 0, 0.9, make_rectangle(0, 0, 9, 9))
            for name in names
        ]
        add_file(tmp_path, "detections", rows)

    write_meal("early")
    write_detections("other")
    source_paths = f"{tmp_path}/log", input_path(str(tmp_path), "detections")
    query = start_meal_log_stream(
        *source_paths,
        *create_lookup_tables(spark),
        f"{tmp_path}/t",
        f"{tmp_path}/s",
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_detections("early", "late")
        query.processAllAvailable()
        write_meal("late")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        ResultTable(spark, f"{tmp_path}/t").read().select("image_id"),
        [("early",), ("late",)],
    )
    detection_progress = [
        source for progress in query.recentProgress for source in progress.sources[1:]
    ]
    assert sum(source.numInputRows for source in detection_progress) == 3


@pytest.mark.parametrize(("remember", "n_items"), [("1 day", 2), ("1 millisecond", 3)])
def test_duplicate_is_recounted_only_after_deduplication_state_expires(
    spark, tmp_path, remember, n_items
):
    for payload_id in (1, 2, 1):
        add_file(
            tmp_path,
            "item_payloads",
            [{"payload_id": payload_id, "ml_json": '[{"food_item": "Rice"}]'}] * 2,
        )
        payloads_df = stream_input(spark, str(tmp_path), "item_payloads")
        follow_food_totals(
            payloads_df, f"{tmp_path}/t", f"{tmp_path}/s", remember=remember
        ).awaitTermination()
    assert_rows_equal(
        food_totals_table(spark, f"{tmp_path}/t").read().select("food_item", "n_items"),
        [("Rice", n_items)],
    )


def test_short_state_retention_does_not_drop_late_rows(spark, tmp_path):
    for timestamp in ("2025-06-20 12:00:00", "1999-01-01 08:00:00"):
        add_file(tmp_path, "meal_log", [{"user_id": "u", "meal_time": at(timestamp)}])
        meals_df = stream_input(spark, str(tmp_path), "meal_log")
        follow_hourly_logging(
            meals_df, f"{tmp_path}/t", f"{tmp_path}/s", remember="1 millisecond"
        ).awaitTermination()
    assert_rows_equal(
        hourly_table(spark, f"{tmp_path}/t").read().select("n_meals", "n_users"),
        [(1, 1), (1, 1)],
    )


@pytest.mark.parametrize(
    ("stream", "module", "step"),
    [
        ("sessions", sessions, "_merge"),
        ("alerts", alerts, "_at_risk"),
        ("matches", matching, "match_photos"),
    ],
    ids=["sessions", "alerts", "matches"],
)
def test_late_row_does_not_reprocess_other_users(
    spark, small_data_dir, tmp_path, monkeypatch, stream, module, step
):
    start_stream, table_names, *_ = STREAMS[stream]
    late_row = {
        "row_id": -1,
        "user_id": "newcomer",
        "image_path": "new.png",
        "calories": 1.0,
    }
    late_row |= {
        "meal_time": at("2025-06-03 12:00:00"),
        "time_text": "2025-04-01 12:00:00",
    }

    def run_query() -> None:
        source_dfs = (
            stream_input(spark, str(tmp_path), table_name) for table_name in table_names
        )
        start_stream(*source_dfs, f"{tmp_path}/t", f"{tmp_path}/s").awaitTermination()

    for table_name in table_names:
        add_file(tmp_path, table_name, read_sample_rows(small_data_dir, table_name))
    run_query()
    add_file(tmp_path, table_names[0], [late_row])
    original, row_counts = getattr(module, step), []
    monkeypatch.setattr(
        module,
        step,
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    run_query()
    assert row_counts == [1]


def test_late_row_merges_sessions_across_midnight_in_running_stream(spark, tmp_path):
    def write_meals(*timestamps: str) -> None:
        add_file(
            tmp_path,
            "meal_log",
            [{"user_id": "u", "meal_time": at(timestamp)} for timestamp in timestamps],
        )

    write_meals("2025-06-02 23:40:00", "2025-06-03 00:40:00", "2025-06-03 01:10:01")
    meals_df = stream_input(spark, str(tmp_path), "meal_log")
    query = follow_sessions(
        meals_df,
        f"{tmp_path}/sessions",
        f"{tmp_path}/state",
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_meals("2025-06-03 00:10:00")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        session_table(spark, f"{tmp_path}/sessions").read(),
        [
            ("u", at("2025-06-02 23:40:00"), at("2025-06-03 00:40:00"), 3),
            ("u", at("2025-06-03 01:10:01"), at("2025-06-03 01:10:01"), 1),
        ],
    )
