"""Per-user daily calorie forecasts with a two-week horizon."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealspark.distributed.workspace import materialize
from mealspark.learning.holdout import HELD_OUT_DAYS, last_training_day
from mealspark.operators.diaries import compute_daily_intake

# A user's typical daily intake is the mean of these quantiles, which is more stable than the median on small samples.
_MIDDLE_QUANTILES = (0.3, 0.4, 0.5, 0.6, 0.7)


def _weekday_factors(daily_intake: DataFrame) -> list[float]:
    """Return each weekday's seasonal factor (intake relative to the users' own means), starting with Monday."""
    with_mean = daily_intake.withColumn(
        "user_mean", F.avg("calories").over(Window.partitionBy("user_id"))
    )
    ratio = F.try_divide(F.sum("calories"), F.sum("user_mean")).alias("factor")
    factors = dict(
        with_mean.groupBy(F.weekday("meal_date"))
        .agg(ratio)
        .filter(F.col("factor") > 0)
        .collect()
    )
    return [factors.get(weekday, 1.0) for weekday in range(7)]


def forecast_calories(
    items: DataFrame, held_out_days: int = HELD_OUT_DAYS, min_days: int = 7
) -> DataFrame:
    """Predict calories on the held-out logged days for users with at least ``min_days`` training days.

    The prediction is the user's typical daily intake times a global weekday factor. Typical intake is a smoothed
    median, since a few outlier portions skew the mean (the baseline) well above most days.
    """
    daily_intake = materialize(
        compute_daily_intake(items).select("user_id", "meal_date", "calories"),
        "daily-calories",
    )
    is_training = F.col("meal_date") <= last_training_day(
        daily_intake, "meal_date", held_out_days
    )
    factor = F.lit(_weekday_factors(daily_intake.filter(is_training)))[
        F.weekday("meal_date")
    ]
    quantiles = F.percentile(F.col("calories") / factor, list(_MIDDLE_QUANTILES))
    typical_intake = sum(quantiles[i] for i in range(len(_MIDDLE_QUANTILES))) / len(
        _MIDDLE_QUANTILES
    )
    user_stats = (
        daily_intake.filter(is_training)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("calories").alias("baseline_calories"),
            typical_intake.alias("usual_day"),
        )
        .filter(F.col("n_days") >= min_days)
    )
    return (
        daily_intake.filter(~is_training)
        .join(user_stats, "user_id")
        .select(
            "user_id",
            "meal_date",
            F.col("calories").alias("actual_calories"),
            "baseline_calories",
            F.greatest(F.col("usual_day") * factor, F.lit(0.0)).alias(
                "predicted_calories"
            ),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the baseline."""
    actual = F.col("actual_calories")
    return forecasts.agg(
        F.count("*").alias("n_days"),
        F.avg(F.abs(F.col("predicted_calories") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("baseline_calories") - actual)).alias("baseline_error"),
    )
