"""Per-user food intake reports.

``user_id`` is skewed: the form's default user can account for a large share of all rows. Every report therefore
aggregates first, so its window functions process only one row per user and day, or per user and food.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealspark.distributed.joins import skew_join
from mealspark.distributed.ordering import add_row_numbers
from mealspark.functions.numbers import to_tenths, total
from mealspark.operators.history import (
    filter_diary_rows,
    filter_labelled_rows,
    with_meal_time,
)
from mealspark.schemas import NUTRIENTS


def compute_daily_intake(items: DataFrame) -> DataFrame:
    """Aggregate meal count, item count, weight and the seven nutrients per user and day."""
    return (
        filter_diary_rows(items)
        .groupBy("user_id", "meal_date")
        .agg(
            F.count_distinct("image_id").alias("n_meals"),
            F.count("*").alias("n_items"),
            *(total(name).alias(name) for name in ("estimated_weight_g", *NUTRIENTS)),
        )
    )


def compute_rolling_intake(items: DataFrame, days: int = 7) -> DataFrame:
    """Compute trailing ``days``-day averages per user and logged day, plus the prior period's average calories.

    Days without a log are treated as missing rather than zero intake, so they are excluded from the averages.
    """
    user_window = Window.partitionBy("user_id").orderBy("day_no")
    current_window = user_window.rangeBetween(1 - days, 0)
    prior_window = user_window.rangeBetween(1 - 2 * days, -days)
    return (
        compute_daily_intake(items)
        .withColumn("day_no", F.unix_date("meal_date"))
        .select(
            "user_id",
            "meal_date",
            F.count("*").over(current_window).cast("int").alias("days_logged"),
            F.avg("calories").over(current_window).alias("avg_calories"),
            F.avg("sugars_g").over(current_window).alias("avg_sugars_g"),
            F.avg("dietary_fiber_g").over(current_window).alias("avg_fiber_g"),
            F.avg("calories").over(prior_window).alias("prior_avg_calories"),
        )
    )


def get_top_foods(items: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each user's ``top_n`` foods by calories, with their share of that user's total."""
    user_window = Window.partitionBy("user_id")
    return (
        filter_labelled_rows(items)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "food_key")
        .agg(
            F.count("*").alias("n_items"),
            total(to_tenths(F.col("calories"))).alias("tenths"),
        )
        .select(
            "user_id",
            F.row_number()
            .over(user_window.orderBy(F.desc("tenths"), "food_key"))
            .alias("food_rank"),
            "food_key",
            "n_items",
            (F.col("tenths") / 10).alias("calories"),
            F.try_divide("tenths", F.sum("tenths").over(user_window)).alias("share"),
        )
        .filter(F.col("food_rank") <= top_n)
    )


def diet_quality_ranking(items: DataFrame) -> DataFrame:
    """Rank users by their gram-weighted mean nutrition score. Equal scores share a rank.

    The score uses integer arithmetic and is rounded half up to four decimals, so float error cannot break ties.
    """
    weight, score = (
        to_tenths(F.col(name)).cast("long")
        for name in ("estimated_weight_g", "nutrition_density")
    )
    scaled_score = F.signum("weighted") * F.expr(
        "(2000 * abs(weighted) + tenths) div (2 * tenths)"
    )
    user_scores = (
        items.filter(F.col("user_id").isNotNull() & score.isNotNull() & (weight > 0))
        .groupBy("user_id")
        .agg(
            F.sum(weight).alias("tenths"),
            F.sum((weight * score).cast("decimal(20, 0)")).alias("weighted"),
        )
        .select(
            "user_id",
            (F.col("tenths") / 10).alias("total_weight_g"),
            (scaled_score / 10_000).alias("score"),
        )
    )
    numbered = add_row_numbers(user_scores, [F.desc("score"), "user_id"], "place")
    n_users = numbered.agg(F.count("*")).scalar()
    score_ranks = numbered.groupBy("score").agg(
        F.min("place").alias("user_rank"), F.max("place").alias("last_place")
    )
    share_below = ((n_users - F.col("last_place")) / n_users).alias("share_below")
    return skew_join(numbered, score_ranks, ["score"], "inner").select(
        *user_scores.columns, "user_rank", share_below
    )


def compute_logging_streaks(meals: DataFrame) -> DataFrame:
    """Compute each user's active days and consecutive-day streaks from the meal log."""
    valid_meals = meals.dropna(subset=["user_id", "meal_time"])
    user_days = valid_meals.select(
        "user_id", F.col("meal_time").cast("date").alias("day")
    )
    latest_day = user_days.agg(F.max("day")).scalar()
    # Gaps and islands: the date minus the row number is constant within a streak, so it serves as the streak ID.
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streak_length = F.col("length")
    return (
        user_days.distinct()
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("length"),
        )
        .withColumn(
            "current",
            F.when(F.col("last_day") == latest_day, streak_length).otherwise(0),
        )
        .groupBy("user_id")
        .agg(
            F.sum(streak_length).cast("int").alias("active_days"),
            F.count("*").cast("int").alias("n_streaks"),
            F.max(streak_length).alias("longest_streak"),
            F.min_by("first_day", F.struct(-streak_length, "first_day")).alias(
                "longest_start"
            ),
            F.max("current").alias("current_streak"),
        )
    )


def compute_ingredient_exposure(items: DataFrame) -> DataFrame:
    """Return item count, meal count and latest meal time per user and ingredient."""
    ingredients = F.array_remove(
        F.array_distinct(F.split(F.trim(F.lower("ingredients")), " *, *")), ""
    )
    return (
        with_meal_time(items)
        .filter(F.col("user_id").isNotNull())
        .select(
            "user_id",
            "image_id",
            "meal_time",
            F.explode(ingredients).alias("ingredient"),
        )
        .groupBy("user_id", "ingredient")
        .agg(
            F.count("*").alias("n_items"),
            F.count_distinct("image_id").alias("n_meals"),
            F.max("meal_time").alias("last_eaten"),
        )
    )
