"""Tests for the ML models, using held-out data and brute-force reference results."""

import tracemalloc

import numpy as np
import onnxruntime
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mealspark.errors import ModelUnavailable
from mealspark.jobs.photos import store_detections
from mealspark.learning.calibration import fit_isotonic_rates
from mealspark.learning.diet_cells import fit_cells
from mealspark.learning.diet_types import cluster_diets
from mealspark.learning.forecast import forecast_calories
from mealspark.learning.neighbours import find_similar_users
from mealspark.learning.recommendations import Recommender
from mealspark.plans import sql_parts as sql
from mealspark.plans.diaries import DAILY_INTAKE_SQL
from mealspark.plans.photos import segment_with_trained_network
from mealspark.sources.inputs import read_input
from mealspark.vision.networks import PublishedNetwork
from tests.builders import create_lookup_tables, read_sample_rows, table
from tests.comparison import assert_rows_equal, connect_duckdb
from tests.pixel_checks import decode_with_jvm, flood_fill_regions


def eaten(
    spark,
    diets: dict[str | None, list[str | None]],
    time_text: str = "2025-03-03 12:00:00",
):
    rows = [
        (None, None, user, time_text, None, food)
        for user, foods in diets.items()
        for food in foods
    ]
    return table(spark, "nutrition_history", rows)


def make_labelled_photos(
    spark, *photos: tuple[str, bytes, list[tuple[str, list[dict]]]]
):
    """Build the hand_labels and photos DataFrames from (fold, content, regions) tuples."""
    labels = [
        (
            str(i),
            fold,
            [{"food_item": food, "polygon": polygon} for food, polygon in regions],
        )
        for i, (fold, _, regions) in enumerate(photos)
    ]
    photo_rows = [
        {"image_path": str(i), "content": content}
        for i, (_, content, _) in enumerate(photos)
    ]
    return table(spark, "hand_labels", labels), table(spark, "photos", photo_rows)


def test_held_out_calories_do_not_leak_into_forecast(spark, data_dir):
    history_df = read_input(spark, data_dir, "nutrition_history")
    forecasts_df = forecast_calories(history_df).drop("actual_calories")
    is_held_out = F.col("time_text") >= str(
        forecasts_df.agg(F.min("meal_date")).first()[0]
    )
    perturbed_df = history_df.withColumn(
        "calories", F.when(is_held_out, 1e6).otherwise(F.col("calories"))
    )
    assert_rows_equal(
        forecast_calories(perturbed_df).drop("actual_calories"), forecasts_df
    )


def test_recommender_suggests_all_unlogged_foods_when_few_exist(spark):
    diets = {
        "all": list("aaaabbbccd"),
        "most": list("ab"),
        "one": ["A"],
        None: ["e"],
        "none": [None],
    }
    history_df = eaten(spark, diets).union(
        eaten(spark, {"newcomer": ["f"]}, "2025-04-01 12:00:00")
    )
    suggestions_df = (
        Recommender(history_df)
        .suggestions(foods_per_pass=3)
        .select("user_id", "food_key")
    )
    assert_rows_equal(
        suggestions_df,
        [("most", "c"), ("most", "d"), ("one", "b"), ("one", "c"), ("one", "d")],
    )


def test_recommender_learns_long_tail_foods(spark):
    diets = {
        "glutton": [f"common {i}" for i in range(2100)] * 21,
        "newcomer": ["tofu", "miso"],
    }
    diets |= {f"fan {i}": ["tofu", "miso", "natto"] for i in range(20)}
    suggestions_df = Recommender(eaten(spark, diets), held_out_days=0).suggestions(
        count=1, foods_per_pass=1024
    )
    assert_rows_equal(
        suggestions_df.where("user_id = 'newcomer'").select("food_key"), [("natto",)]
    )


def test_fit_cells_keeps_cell_sizes_bounded_with_many_users(spark):
    def make_entry(food: int):
        return F.struct(
            F.lit(food).cast("long").alias("food"),
            (F.pmod(F.xxhash64("id", F.lit(food)), F.lit(50)) + 1),
        )

    diets_df = spark.range(48_000).select(
        F.array(*map(make_entry, range(6))).alias("diet")
    )
    cell_sizes = np.bincount(
        fit_cells(diets_df, 48_000, n_cells=1500).homes(diets_df.toArrow()["diet"])
    )
    assert len(cell_sizes) >= 1500 and cell_sizes.max() < 4 * 32


@pytest.mark.parametrize("block_users", [25, 2048])
def test_neighbour_search_has_high_recall_and_exact_cosine_similarity(
    spark, large_data_dir, block_users
):
    history_pdf = (
        connect_duckdb(large_data_dir)
        .execute(f"SELECT user_id, food_key FROM {sql.HISTORY}")
        .df()
    )
    counts = pd.crosstab(history_pdf.user_id, history_pdf.food_key)
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    top5_thresholds = dict(
        zip(similarities.index, np.sort(similarities, axis=1)[:, -5])
    )

    actual = find_similar_users(
        read_input(spark, large_data_dir, "nutrition_history"), block_users=block_users
    ).toPandas()
    assert np.allclose(
        actual.similarity,
        [similarities.at[pair] for pair in zip(actual.user_id, actual.neighbour_id)],
    )
    for _, user_neighbours in actual.sort_values("neighbour_rank").groupby("user_id"):
        assert list(user_neighbours.neighbour_rank) == list(
            range(1, user_neighbours.neighbour_id.nunique() + 1)
        )
        assert (
            len(user_neighbours) <= 5
            and user_neighbours.similarity.is_monotonic_decreasing
        )
    assert (
        actual.similarity >= actual.user_id.map(top5_thresholds) - 1e-9
    ).sum() >= 0.88 * 5 * len(unit_vectors)


def test_identical_diets_get_five_neighbours_and_disjoint_diet_gets_none(spark):
    diets = {
        **{f"twin {i}": ["Rice"] for i in range(300)},
        "loner": ["leek"],
        None: ["leek"],
    }
    actual = find_similar_users(eaten(spark, diets), block_users=50).toPandas()
    assert actual.user_id.value_counts().to_dict() == {
        f"twin {i}": 5 for i in range(300)
    }
    assert (actual.similarity == 1).all() and (
        actual.user_id != actual.neighbour_id
    ).all()


def test_clustering_handles_fewer_diets_than_clusters(spark):
    nutrients_by_user = {
        "a": {"fat_g": 1.0},
        "b": {"fat_g": 7.0},
        "c": {"carbs_g": 1.0},
        "d": {},
    }
    rows = [
        {"user_id": user, **nutrients} for user, nutrients in nutrients_by_user.items()
    ]
    clusters = dict(
        cluster_diets(table(spark, "nutrition_history", rows))
        .select("user_id", "cluster_id")
        .collect()
    )
    assert (
        set(clusters) == set("abc") and clusters["a"] == clusters["b"] != clusters["c"]
    )


def test_isotonic_regression_pools_decreasing_rates():
    assert fit_isotonic_rates(
        np.array([1, 3, 1, 9]), np.array([10, 4, 6, 10])
    ).tolist() == [0.1, 0.4, 0.4, 0.9]


@pytest.mark.parametrize("name", ["net_1", "net_2"])
def test_tiled_inference_matches_full_image_inference(
    spark, small_data_dir, tmp_path, name
):
    files = {
        row["image_path"]: row["content"]
        for row in read_sample_rows(small_data_dir, "camera_photos")
    }
    pixels = np.hstack(
        [
            photo[::4, ::4][:150]
            for photo in decode_with_jvm(spark, tmp_path / "files", files).values()
        ]
    )
    pixels = np.vstack([pixels] * 2)
    [network_row] = [
        row
        for row in read_sample_rows(small_data_dir, "networks")
        if row["model_name"] == name
    ]
    full_image_input = {"pixels": pixels.transpose(2, 0, 1)[None].astype(np.float32)}
    [[probabilities]] = onnxruntime.InferenceSession(network_row["content"]).run(
        None, full_image_input
    )
    regions = flood_fill_regions(
        (probabilities.argmax(axis=2) + 1) % probabilities.shape[2]
    )
    expected = [
        (label - 1, np.mean([probabilities[*coord, label - 1] for coord in coords]))
        for label, coords in regions
    ]

    network = PublishedNetwork(spark, str(tmp_path), name)
    network.publish_from(read_input(spark, small_data_dir, "networks"))
    actual = [
        detection[:2] for detection in network.model().segmenter().segment(pixels)
    ]
    assert len(actual) == len(expected) > 5 and np.allclose(actual, expected, atol=1e-4)


def test_missing_or_corrupt_network_raises_model_unavailable(spark, tmp_path):
    network = PublishedNetwork(spark, str(tmp_path), "best_1")
    with pytest.raises(ModelUnavailable, match="has no network.onnx"):
        network.model()
    network.publish(b"made-up bytes that are no network", ["rice"], reach=0)
    with pytest.raises(ModelUnavailable, match="will not load"):
        store_detections(
            table(spark, "photos", []),
            create_lookup_tables(spark)[0],
            f"{tmp_path}/out",
            network.model(),
        )
