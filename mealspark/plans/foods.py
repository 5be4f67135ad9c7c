"""Food-level reports aggregated across all users."""

from pyspark.sql import DataFrame, SparkSession

from mealspark.operators import foods
from mealspark.plans import sql_parts as sql
from mealspark.sources.inputs import read_input

_MEAL_FOODS_SQL = f"SELECT DISTINCT image_id, food_key FROM {sql.HISTORY} WHERE image_id IS NOT NULL AND food_key IS NOT NULL"


def weekly_food_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each food's weekly item count, share, rank and week-over-week growth."""
    return foods.compute_weekly_trends(read_input(spark, data_dir, "nutrition_history"))


WEEKLY_TRENDS_SQL = f"""
    WITH weeks AS (
        SELECT date_trunc('week', meal_date)::DATE AS week_start, food_key, count(*) AS n_items
        FROM {sql.HISTORY} WHERE food_key IS NOT NULL AND meal_date IS NOT NULL GROUP BY 1, 2)
    SELECT w.*, w.n_items / sum(w.n_items) OVER (PARTITION BY w.week_start) AS share,
           (rank() OVER (PARTITION BY w.week_start ORDER BY w.n_items DESC))::INT AS week_rank,
           coalesce(p.n_items, 0) AS previous_items, (w.n_items - p.n_items) / p.n_items AS growth
    FROM weeks w LEFT JOIN weeks p ON p.food_key = w.food_key AND p.week_start = w.week_start - 7"""


def food_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of foods that co-occur in meals and compute their lift."""
    return foods.find_food_pairs(read_input(spark, data_dir, "nutrition_history"))


FOOD_PAIRS_SQL = f"""
    WITH servings AS (SELECT *, count(*) OVER (PARTITION BY food_key) AS n FROM ({_MEAL_FOODS_SQL}))
    SELECT a.food_key AS food_a, b.food_key AS food_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
           n_both * (SELECT count(DISTINCT image_id) FROM servings) / (a.n * b.n) AS lift
    FROM servings a JOIN servings b ON a.image_id = b.image_id AND a.food_key < b.food_key
    GROUP BY a.food_key, b.food_key, a.n, b.n HAVING n_both >= 3"""


def frequent_food_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of foods across meals."""
    return foods.find_frequent_food_sets(
        read_input(spark, data_dir, "nutrition_history")
    )


FREQUENT_SETS_SQL = f"""
    WITH RECURSIVE servings AS ({_MEAL_FOODS_SQL}),
    meals AS (SELECT count(DISTINCT image_id) AS n FROM servings),
    subsets AS (
        SELECT image_id, [food_key] AS members FROM servings
        UNION ALL
        SELECT image_id, list_append(members, food_key)
        FROM (FROM subsets QUALIFY count(*) OVER (PARTITION BY members) >= 3) JOIN servings USING (image_id)
        WHERE food_key > members[-1])
    SELECT array_to_string(members, ' | ') AS foods, len(members)::INT AS set_size, count(*) AS n_meals,
           count(*) / n AS support
    FROM subsets, meals GROUP BY members, n HAVING n_meals >= 3 AND n_meals * 1000 >= n"""


def portion_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored portions whose weight is an outlier for their food."""
    return foods.find_portion_outliers(read_input(spark, data_dir, "nutrition_history"))


PORTION_OUTLIERS_SQL = f"""
    WITH portions AS (
        SELECT row_id, food_key, {sql.to_integer_tenths("estimated_weight_g")} AS w, median(w) OVER food AS middle
        FROM {sql.HISTORY} WHERE food_key IS NOT NULL AND estimated_weight_g IS NOT NULL
        WINDOW food AS (PARTITION BY food_key) QUALIFY count(*) OVER food >= 20)
    SELECT row_id, food_key, w / 10 AS weight_g, middle / 10 AS median_g, mad / 10 AS mad_g
    FROM (SELECT *, median(abs(w - middle)) OVER (PARTITION BY food_key) AS mad FROM portions)
    WHERE mad > 0 AND abs(w - middle) > 6 * mad"""


def approx_food_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and meal counts for each food, per month and overall."""
    return foods.approx_reach(read_input(spark, data_dir, "nutrition_history"))


def approx_portion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate portion size quantiles for each food."""
    return foods.approx_portion_quantiles(
        read_input(spark, data_dir, "nutrition_history")
    )
