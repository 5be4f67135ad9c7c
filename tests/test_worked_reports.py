"""Tests for reports using small synthetic datasets and hand-calculated expected results."""

import json
from datetime import date

import pytest

from mealspark.operators.payloads import items_from_payloads, items_to_parts
from mealspark.plans import diaries, foods, models, processing
from tests.builders import CATALOGUE, CLASSES, add_file, at, make_rectangle, table
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            add_file(tmp_path, name, rows)
        return query(spark, str(tmp_path))

    return run_query


def stored(columns: str, rows: list[tuple]) -> list[dict]:
    return [
        {"row_id": row_id, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(rows)
    ]


def test_food_pairs(run):
    meals = [
        ["Rice", "egg", "egg"],
        ["rice", "egg", "ham"],
        ["rice", "EGG", "ham"],
        ["rice"],
        ["ham"],
        [None],
    ]
    rows = [
        (str(meal_id), food)
        for meal_id, meal_foods in enumerate(meals)
        for food in meal_foods
    ] + [(None, "egg")]
    # Of five valid meals, three contain egg, four contain rice and three contain both. Ham co-occurs with each only twice.
    pairs_df = run(
        foods.food_pairs, nutrition_history=stored("image_id food_item", rows)
    )
    assert_rows_equal(pairs_df, [("egg", "rice", 3, 3, 4, 1.25)])


def test_portion_outliers(run):
    weights = [131.1, 131.0, 70.9, 71.0] + [96.0, 106.0] * 8
    rows = (
        [("Rice", w) for w in weights]
        + [("egg", w) for w in weights[:19]]
        + [("ham", 5.0)] * 20
        + [("ham", 900.0)]
    )
    # Rice has a median of 101 and a median absolute deviation (MAD) of 5, so the accepted range is 71 to 131.
    # Egg has too few rows, and ham has a MAD of zero.
    outliers_df = run(
        foods.portion_outliers,
        nutrition_history=stored("food_item estimated_weight_g", rows),
    )
    assert_rows_equal(
        outliers_df, [(0, "rice", 131.1, 101.0, 5.0), (2, "rice", 70.9, 101.0, 5.0)]
    )


def test_logging_streaks(run):
    days_by_user = {"steady": [1, 2, 2, 4, 5, 9], "gone": [6, 7, 8], None: [20]}
    log_rows = [
        (None, user, at(f"2025-06-{day:02d} 23:59:59"))
        for user, days in days_by_user.items()
        for day in days
    ]
    expected = [
        ("steady", 5, 3, 2, date(2025, 6, 1), 1),
        ("gone", 3, 1, 3, date(2025, 6, 6), 0),
    ]
    assert_rows_equal(run(diaries.logging_streaks, meal_log=log_rows), expected)


def test_rolling_intake(run):
    intake = [
        (1, 100.0, 10.0),
        (1, 200.0, None),
        (7, 500.0, 2.0),
        (8, None, None),
        (21, 50.0, 1.0),
    ]
    rows = [("u", f"2025-03-{day:02d} 12:00:00", *amounts) for day, *amounts in intake]
    rows.append(("u", "2025-02-30 12:00:00", 9.0))
    expected = [
        (1, 1, 300.0, 10.0, None),
        (7, 2, 400.0, 6.0, None),
        (8, 2, 250.0, 1.0, 300.0),
        (21, 1, 50.0, 1.0, 0.0),
    ]
    assert_rows_equal(
        run(
            diaries.user_rolling_intake,
            nutrition_history=stored("user_id time_text calories sugars_g", rows),
        ),
        [
            ("u", date(2025, 3, day), n_days, calories, sugars, 0.0, prior)
            for day, n_days, calories, sugars, prior in expected
        ],
    )


def test_confusion_matrix(run):
    true_labels = ["rice", "rice", "egg"]
    regions = [
        {"food_item": food, "polygon": make_rectangle(100 * i, 0, 10, 10)}
        for i, food in enumerate(true_labels)
    ]
    # In order: exact match, duplicate with lower IoU, wrong class at IoU = 0.5, IoU < 0.5, low-confidence exact match.
    predictions = [
        (0, 0.9, 0, 10),
        (0, 0.99, 0, 9),
        (1, 0.9, 100, 5),
        (1, 0.9, 200, 4),
        (1, 0.25, 200, 10),
    ]
    detections = [
        ("best_1", "p", i, class_id, score, make_rectangle(x, 0, w, 10))
        for i, (class_id, score, x, w) in enumerate(predictions)
    ]
    tables = {
        "detections": detections,
        "class_names": CLASSES[:2],
        "hand_labels": [("p", "train", regions)],
    }
    expected_pairs = [
        ("rice", "rice"),
        (None, "rice"),
        ("rice", "egg"),
        (None, "egg"),
        ("egg", None),
    ]
    assert_rows_equal(
        run(models.model_confusion_matrix, **tables),
        [("best_1", *pair, 1) for pair in expected_pairs],
    )


def test_nutrition_as_of_meal_time(run):
    times = [
        None,
        "2025-06-02 11:59:59",
        "2025-06-02 12:00:00",
        "2025-06-03 12:00:00",
        "2025-06-04 12:00:00",
    ]
    items_df = run(
        processing.nutrition_as_of_meal_time,
        meal_log=[
            (str(i), "u", time and at(time), "p", 25.0) for i, time in enumerate(times)
        ],
        detections=[("best_1", "p", 0, 0, 0.9, make_rectangle(0, 0, 100, 100))],
        class_names=CLASSES,
        food_catalogue=CATALOGUE,
        catalogue_changes=[
            (1, at(times[2]), "upsert", "RICE", 1.0, 200.0),
            (2, at(times[3]), "upsert", "rice", 0.0, 999.0),
            (3, at(times[4]), "delete", "rice"),
        ],
    )
    # The rice volume is 50 cubic centimetres. The second change has zero density, so it is never applied.
    original = ("rice", None, 40.0, 50.0)
    updated = ("rice", 1, 50.0, 100.0)
    deleted = ("default", None, 25.0, 25.0)
    expected = [
        (str(i), *entry)
        for i, entry in enumerate([original, original, updated, updated, deleted])
    ]
    assert_rows_equal(
        items_df.select(
            "image_id", "food_key", "change_id", "estimated_weight_g", "calories"
        ),
        expected,
    )


def test_trailing_text_after_json_array_invalidates_entire_payload(spark):
    # All payloads except the first are intentionally malformed.
    suffixes = ["", ",[]] junk", ',[{"food_item":"a"}]] junk', "]", ",[]"]
    payloads = [
        {"payload_id": i, "ml_json": '[{"food_item":"a"}]' + suffix}
        for i, suffix in enumerate(suffixes)
    ]
    assert_rows_equal(
        items_from_payloads(table(spark, "item_payloads", payloads)).select(
            "payload_id"
        ),
        [(0,)],
    )


def test_large_meal_is_exported_in_parts(spark):
    rows = [("large", food) for food in (None, "a", "b", None, "c", "d", "e")] + [
        ("empty", None),
        (None, "f"),
    ]
    parts_df = items_to_parts(
        table(spark, "nutrition_history", stored("image_id food_item", rows)),
        items_per_part=2,
    )
    actual = {
        row[:2]: "".join(item["food_item"] for item in json.loads(row.ml_json))
        for row in parts_df.collect()
    }
    assert actual == {
        ("large", 0): "ab",
        ("large", 1): "cd",
        ("large", 2): "e",
        ("empty", 0): "",
    }
