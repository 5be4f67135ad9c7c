"""Tests comparing sketch-based approximate reports with exact results."""

import numpy as np
import pytest

from mealspark.operators.foods import approx_reach
from mealspark.plans import foods
from mealspark.plans import sql_parts as sql
from tests.builders import table
from tests.comparison import assert_rows_equal, connect_duckdb


def test_approx_reach_is_close_to_exact_counts(spark, large_data_dir):
    exact = connect_duckdb(large_data_dir).execute(
        f"""SELECT food_key, span, count(*), count(DISTINCT user_id), count(DISTINCT image_id)
            FROM (SELECT *, unnest([strftime(meal_time, '%Y-%m'), 'all']) AS span FROM {sql.HISTORY})
            WHERE food_key IS NOT NULL AND meal_time IS NOT NULL GROUP BY 1, 2"""
    )
    estimates = foods.approx_food_reach(spark, large_data_dir).collect()
    for actual, expected in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.03, abs=1
        )


def test_approx_reach_counts_empty_ids_and_ignores_null_ids(spark):
    rows = [
        (row_id, None, user_id, "2025-03-03 10:00:00", None, "Leek")
        for row_id, user_id in enumerate(["", None])
    ]
    expected = [("leek", span, 2, 1, 0) for span in ("2025-03", "all")]
    assert_rows_equal(approx_reach(table(spark, "nutrition_history", rows)), expected)


def test_portion_quantiles_are_within_rank_error_tolerance(spark, large_data_dir):
    exact = connect_duckdb(large_data_dir).execute(
        f"""SELECT food_key, list(estimated_weight_g) FROM {sql.HISTORY}
            WHERE food_key IS NOT NULL AND estimated_weight_g IS NOT NULL GROUP BY 1"""
    )
    estimates = foods.approx_portion_quantiles(spark, large_data_dir).collect()
    for row, (food_key, weights) in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert (row.food_key, row.n_items, row.min_g, row.max_g) == (
            food_key,
            len(weights),
            min(weights),
            max(weights),
        )
        assert list(row[2:]) == sorted(row[2:])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:6]):
            assert (
                np.less(weights, estimate).sum()
                <= (quantile + 0.005) * len(weights) + 1
            )
            assert (
                np.less_equal(weights, estimate).sum()
                >= (quantile - 0.005) * len(weights) - 1
            )
