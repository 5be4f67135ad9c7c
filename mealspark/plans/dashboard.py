"""Queries for the dashboard's metrics and chart."""

from pyspark.sql import DataFrame, SparkSession

from mealspark.operators import dashboard
from mealspark.operators.dashboard import HEADLINE_SUM_COLUMNS
from mealspark.plans import sql_parts as sql
from mealspark.plans.storage import scan_results
from mealspark.schemas import NUTRIENTS
from mealspark.sources.inputs import read_input


def count_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the processed meals."""
    return dashboard.compute_headline_totals(scan_results(spark, data_dir)).select(
        "meals"
    )


MEAL_COUNT_SQL = "SELECT count(DISTINCT image_id) AS meals FROM nutrition_history"


def nutrient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six headline nutrient totals, exact to one decimal place."""
    return dashboard.compute_headline_totals(scan_results(spark, data_dir)).select(
        *HEADLINE_SUM_COLUMNS
    )


_EXACT_SUMS = {
    name: f"coalesce(sum({sql.to_integer_tenths(name)}), 0) / 10"
    for name in HEADLINE_SUM_COLUMNS
}
NUTRIENT_TOTALS_SQL = f"SELECT {sql.select_list(_EXACT_SUMS)} FROM nutrition_history"


def avg_nutrition_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean nutrition score over items, not averaged per meal or weighted by grams."""
    return dashboard.compute_headline_totals(scan_results(spark, data_dir)).select(
        "nutrition_density"
    )


_EXACT_MEAN = f"sum({sql.to_integer_tenths('nutrition_density')}) / (10 * count(nutrition_density))"
MEAN_SCORE_SQL = f"SELECT {_EXACT_MEAN} AS nutrition_density FROM nutrition_history"


def nutrition_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight headline metrics as numeric values and display text."""
    return dashboard.build_headline_metrics(scan_results(spark, data_dir))


HEADLINE_METRICS_SQL = f"""
    SELECT metric, figure,
           CASE metric WHEN 'meals' THEN figure::BIGINT::VARCHAR
                       WHEN 'nutrition_density' THEN printf('%.1f', figure)
                       ELSE format('{{:,.1f}}', figure) END AS display_text
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ({MEAL_COUNT_SQL}), ({NUTRIENT_TOTALS_SQL}), ({MEAN_SCORE_SQL}))
    UNPIVOT INCLUDE NULLS (figure FOR metric IN (meals, {", ".join(HEADLINE_SUM_COLUMNS)}, nutrition_density))"""


def calories_by_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total calories per food label for the dashboard chart."""
    return dashboard.calories_by_food(read_input(spark, data_dir, "nutrition_history"))


CALORIES_BY_FOOD_SQL = f"""
    SELECT food_item, {sql.coalesced_sums("calories")} FROM nutrition_history WHERE food_item IS NOT NULL GROUP BY 1"""


def meal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total calories and mean nutrition score of each processed meal."""
    return dashboard.summarise_meals(read_input(spark, data_dir, "nutrition_history"))


MEAL_SUMMARY_SQL = f"""
    SELECT image_id, count(*) AS n_items, {sql.coalesced_sums("calories")}, avg(nutrition_density) AS avg_density
    FROM nutrition_history WHERE image_id IS NOT NULL GROUP BY 1"""


def format_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each meal's calories and mean score as caption text."""
    return dashboard.format_meal_captions(
        read_input(spark, data_dir, "nutrition_history")
    )


MEAL_CAPTIONS_SQL = f"""
    SELECT image_id, printf('%.1f', {_EXACT_SUMS["calories"]}) AS calories_text,
           printf('%.1f', {_EXACT_MEAN}) AS density_text
    FROM nutrition_history WHERE image_id IS NOT NULL GROUP BY 1"""


def nutrition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate nutrition metrics by month, by food, by both and overall."""
    return dashboard.compute_nutrition_rollup(
        read_input(spark, data_dir, "nutrition_history")
    )


ROLLUP_SQL = f"""
    SELECT ['month_food', 'month', 'food', 'all'][grouping(meal_month, food_key) + 1] AS grain, meal_month, food_key,
           count(*) AS n_items, count(DISTINCT image_id) AS n_meals, {sql.coalesced_sums(*NUTRIENTS)},
           avg(nutrition_density) AS avg_density
    FROM (SELECT * REPLACE (coalesce(food_key, 'unknown') AS food_key),
                 coalesce(strftime(meal_time, '%Y-%m'), 'unknown') AS meal_month FROM {sql.HISTORY})
    GROUP BY CUBE (meal_month, food_key) HAVING count(*) > 0"""
