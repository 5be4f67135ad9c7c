"""Queries for per-user food diary reports."""

from pyspark.sql import DataFrame, SparkSession

from mealspark.operators import diaries
from mealspark.plans import sql_parts as sql
from mealspark.schemas import NUTRIENTS
from mealspark.sources.inputs import read_input


def user_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily meal count, food weight and nutrient totals."""
    return diaries.compute_daily_intake(
        read_input(spark, data_dir, "nutrition_history")
    )


DAILY_INTAKE_SQL = f"""
    SELECT user_id, meal_date, count(DISTINCT image_id) AS n_meals, count(*) AS n_items,
           {sql.coalesced_sums("estimated_weight_g", *NUTRIENTS)}
    FROM {sql.HISTORY} WHERE user_id IS NOT NULL AND meal_date IS NOT NULL GROUP BY 1, 2"""


def user_rolling_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's seven-day rolling averages, with the calorie average for the preceding seven days."""
    return diaries.compute_rolling_intake(
        read_input(spark, data_dir, "nutrition_history")
    )


ROLLING_INTAKE_SQL = f"""
    WITH days AS ({DAILY_INTAKE_SQL})
    SELECT user_id, today.meal_date, (count(*) FILTER (age < 7))::INT AS days_logged,
           avg(past.calories) FILTER (age < 7) AS avg_calories, avg(past.sugars_g) FILTER (age < 7) AS avg_sugars_g,
           avg(past.dietary_fiber_g) FILTER (age < 7) AS avg_fiber_g,
           avg(past.calories) FILTER (age >= 7) AS prior_avg_calories
    FROM days today JOIN days past USING (user_id), (SELECT today.meal_date - past.meal_date AS age)
    WHERE age BETWEEN 0 AND 13 GROUP BY 1, 2"""


def user_top_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five foods by total calories."""
    return diaries.get_top_foods(read_input(spark, data_dir, "nutrition_history"))


TOP_FOODS_SQL = f"""
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY tenths DESC, food_key))::INT AS food_rank,
           food_key, n_items, tenths / 10 AS calories,
           tenths / nullif(sum(tenths) OVER (PARTITION BY user_id), 0) AS share
    FROM (SELECT user_id, food_key, count(*) AS n_items, coalesce(sum({sql.to_integer_tenths("calories")}), 0) AS tenths
          FROM {sql.HISTORY} WHERE user_id IS NOT NULL AND food_key IS NOT NULL GROUP BY 1, 2)
    QUALIFY food_rank <= 5"""


def diet_quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by their gram-weighted mean nutrition score."""
    return diaries.diet_quality_ranking(
        read_input(spark, data_dir, "nutrition_history")
    )


DIET_RANKING_SQL = f"""
    WITH users AS (
        SELECT user_id, sum(w) / 10 AS total_weight_g, ((sum(w * d) * 10000 // sum(w) + 5) // 10) / 10000 AS score
        FROM (SELECT user_id, {sql.to_integer_tenths("estimated_weight_g")} AS w,
                     {sql.to_integer_tenths("nutrition_density")} AS d FROM nutrition_history)
        WHERE user_id IS NOT NULL AND d IS NOT NULL AND w > 0 GROUP BY 1)
    SELECT *, rank() OVER (ORDER BY score DESC) AS user_rank,
           (rank() OVER (ORDER BY score) - 1) / count(*) OVER () AS share_below
    FROM users"""


def logging_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's streaks of consecutive days with a logged meal."""
    return diaries.compute_logging_streaks(read_input(spark, data_dir, "meal_log"))


STREAKS_SQL = """
    WITH days AS (
        SELECT DISTINCT user_id, meal_time::DATE AS day FROM meal_log
        WHERE user_id IS NOT NULL AND meal_time IS NOT NULL),
    starts AS (FROM days EXCEPT SELECT user_id, day + 1 FROM days),
    ends AS (FROM days EXCEPT SELECT user_id, day - 1 FROM days),
    streaks AS (
        SELECT user_id, starts.day AS first_day, min(ends.day) AS last_day, (last_day - first_day + 1)::INT AS days
        FROM starts JOIN ends USING (user_id) WHERE ends.day >= starts.day GROUP BY 1, 2)
    SELECT user_id, sum(days)::INT AS active_days, count(*)::INT AS n_streaks, max(days) AS longest_streak,
           first(first_day ORDER BY days DESC, first_day) AS longest_start,
           max(if(last_day = (SELECT max(last_day) FROM streaks), days, 0)) AS current_streak
    FROM streaks GROUP BY 1"""


def ingredient_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often and how recently each user ate each ingredient, e.g. for an allergy review."""
    return diaries.compute_ingredient_exposure(
        read_input(spark, data_dir, "nutrition_history")
    )


INGREDIENT_EXPOSURE_SQL = f"""
    SELECT user_id, lower(trim(piece, ' ')) AS ingredient, count(DISTINCT row_id) AS n_items,
           count(DISTINCT image_id) AS n_meals, max(meal_time) AS last_eaten
    FROM (SELECT *, unnest(string_split(ingredients, ',')) AS piece FROM {sql.HISTORY})
    WHERE user_id IS NOT NULL AND ingredient <> '' GROUP BY 1, 2"""
