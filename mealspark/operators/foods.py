"""Food analytics across all users: trends, co-occurrence, reach and portion sizes."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealspark.distributed.joins import skew_join
from mealspark.distributed.workspace import materialize
from mealspark.functions.numbers import to_tenths
from mealspark.functions.times import format_month, week_start
from mealspark.operators.history import filter_labelled_rows, with_meal_time

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _get_dated_foods(items: DataFrame) -> DataFrame:
    return filter_labelled_rows(with_meal_time(items)).filter(
        F.col("meal_time").isNotNull()
    )


def compute_weekly_trends(items: DataFrame) -> DataFrame:
    """Compute each food's weekly count, share, rank and week-over-week growth."""
    n_items = F.col("n_items")
    previous_items = F.col("previous_items")
    week_window = Window.partitionBy("week_start")
    prior_week_window = (
        Window.partitionBy("food_key")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        _get_dated_foods(items)
        .groupBy(week_start(F.col("meal_date")).alias("week_start"), "food_key")
        .agg(F.count("*").alias("n_items"))
        .withColumns(
            {
                "share": n_items / F.sum(n_items).over(week_window),
                "week_rank": F.rank().over(week_window.orderBy(n_items.desc())),
                "previous_items": F.coalesce(
                    F.sum(n_items).over(prior_week_window), F.lit(0)
                ),
            }
        )
        .withColumn("growth", F.try_divide(n_items - previous_items, previous_items))
    )


def _build_meal_baskets(items: DataFrame) -> DataFrame:
    """Collect each meal's distinct ``foods``. Basket size is bounded by the number of model labels, even for huge meals."""
    by_meal = (
        filter_labelled_rows(items)
        .filter(F.col("image_id").isNotNull())
        .groupBy("image_id")
    )
    return by_meal.agg(F.sort_array(F.collect_set("food_key")).alias("foods")).drop(
        "image_id"
    )


def find_food_pairs(items: DataFrame, min_meals: int = 3) -> DataFrame:
    """Return the food pairs that co-occur in at least ``min_meals`` meals, with their lift.

    Identical baskets are aggregated and infrequent foods are pruned before pairs are generated.
    """
    baskets = materialize(
        _build_meal_baskets(items)
        .groupBy("foods")
        .count()
        .withColumn("plate_no", F.monotonically_increasing_id()),
        "plates",
    )
    basket_items = baskets.select("plate_no", "count", F.explode("foods").alias("food"))
    frequent_foods = (
        basket_items.groupBy("food")
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= min_meals)
    )
    n_meals = baskets.agg(F.sum("count").cast("double")).scalar()
    return (
        skew_join(basket_items, frequent_foods, ["food"], "inner")
        .groupBy("plate_no", "count")
        .agg(F.sort_array(F.collect_list(F.struct("food", "n"))).alias("foods"))
        .select("count", "foods", F.posexplode("foods").alias("position", "a"))
        .select(
            "count",
            "a",
            F.explode(F.slice("foods", F.col("position") + 2, F.size("foods"))).alias(
                "b"
            ),
        )
        .groupBy(
            *(
                F.col(f"{side}.{field}").alias(f"{field}_{side}")
                for field in ("food", "n")
                for side in "ab"
            )
        )
        .agg(F.sum("count").alias("n_both"))
        .filter(F.col("n_both") >= min_meals)
        .select("food_a", "food_b", "n_both", "n_a", "n_b")
        .withColumn(
            "lift",
            F.col("n_both") * n_meals / (F.col("n_a").cast("double") * F.col("n_b")),
        )
    )


def find_frequent_food_sets(
    items: DataFrame, min_meals: int = 3, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Use FP-growth to find the food itemsets that meet both ``min_meals`` and ``min_support``."""
    baskets = materialize(_build_meal_baskets(items), "plates")
    n_baskets = baskets.count()
    min_count = max(min_meals, math.ceil(n_baskets * min_support))
    # FP-growth uses ceil(support * n_baskets); subtracting 0.5 stops float error from raising the threshold.
    fp_growth = FPGrowth(
        itemsCol="foods", minSupport=min(1.0, (min_count - 0.5) / max(n_baskets, 1))
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.col("freq") >= min_count)
        .select(
            F.array_join(F.sort_array("items"), " | ").alias("foods"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("n_meals"),
            (F.col("freq") / n_baskets).alias("support"),
        )
    )


def _with_doubled_median(
    histogram: DataFrame, value: Column, output_column: str
) -> DataFrame:
    """Add twice each food's median, as the sum of its two middle values, so the result stays an integer."""
    food_window = Window.partitionBy("food_key")
    midpoint_offset = 2 * F.sum("count").over(food_window.orderBy(value)) - F.col(
        "n_items"
    )
    lower_median = F.min(F.when(F.col("past_middle") >= 0, value)).over(food_window)
    upper_median = F.min(F.when(F.col("past_middle") > 0, value)).over(food_window)
    return histogram.withColumn("past_middle", midpoint_offset).withColumn(
        output_column, lower_median + upper_median
    )


def find_portion_outliers(
    items: DataFrame, max_deviations: int = 6, min_items: int = 20
) -> DataFrame:
    """Return portions more than ``max_deviations`` median absolute deviations (MAD) from their food's median.

    The median and MAD are exact. Both come from a histogram of weights in tenths of a gram, whose size depends
    on the range of weights rather than on a food's row count.
    """
    portions = filter_labelled_rows(items).select(
        "row_id", "food_key", to_tenths(F.col("estimated_weight_g")).alias("tenths")
    )
    portions = portions.filter(F.col("tenths").isNotNull())
    deviation_x2 = F.abs(2 * F.col("tenths") - F.col("median_x2"))
    histogram = portions.groupBy("food_key", "tenths").count()
    histogram = histogram.withColumn(
        "n_items", F.sum("count").over(Window.partitionBy("food_key"))
    )
    histogram = _with_doubled_median(
        histogram.filter(F.col("n_items") >= min_items), F.col("tenths"), "median_x2"
    )
    histogram = _with_doubled_median(histogram, deviation_x2, "mad_x4")
    food_stats = (
        histogram.select("food_key", "median_x2", "mad_x4")
        .distinct()
        .filter(F.col("mad_x4") > 0)
    )
    return (
        portions.join(materialize(food_stats, "portion-spreads"), "food_key")
        .filter(2 * deviation_x2 > max_deviations * F.col("mad_x4"))
        .select(
            "row_id",
            "food_key",
            (F.col("tenths") / 10).alias("weight_g"),
            (F.col("median_x2") / 20).alias("median_g"),
            (F.col("mad_x4") / 40).alias("mad_g"),
        )
    )


def approx_reach(items: DataFrame) -> DataFrame:
    """Estimate distinct users and meals for each food, per month and overall (``time_span`` = 'all').

    HyperLogLog sketches are built once per food and month, then merged for the overall estimates.
    """
    source_columns = {"approx_users": "user_id", "approx_meals": "image_id"}
    # Hash the IDs first: sketches ignore empty strings, which are valid IDs here.
    sketches = (
        F.hll_sketch_agg(
            F.when(F.col(source).isNotNull(), F.xxhash64(source)), _SKETCH_BITS
        ).alias(name)
        for name, source in source_columns.items()
    )
    return (
        _get_dated_foods(items)
        .groupBy("food_key", format_month(F.col("meal_date")).alias("month"))
        .agg(F.count("*").alias("n_items"), *sketches)
        .withColumn("time_span", F.explode(F.array("month", F.lit("all"))))
        .groupBy("food_key", "time_span")
        .agg(
            F.sum("n_items").alias("n_items"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in source_columns
            ),
        )
    )


def approx_portion_quantiles(items: DataFrame) -> DataFrame:
    """Return each food's minimum, maximum and approximate 10th, 50th and 90th percentile portion weights."""
    weight = F.col("estimated_weight_g")
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        weight, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_labelled_rows(items)
        .filter(weight.isNotNull())
        .groupBy("food_key")
        .agg(
            F.count("*").alias("n_items"),
            F.min(weight).alias("min_g"),
            *(
                quantiles[index].alias(f"p{percentile}_g")
                for index, percentile in enumerate(percentiles)
            ),
            F.max(weight).alias("max_g"),
        )
    )
