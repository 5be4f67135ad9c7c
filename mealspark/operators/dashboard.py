"""Dashboard metrics aggregated from a table of meal items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mealspark.functions.numbers import exact_mean, exact_total, format_metric, total
from mealspark.functions.times import format_month
from mealspark.operators.history import with_meal_time
from mealspark.schemas import DISPLAY_COLUMNS, MEASURES, NUTRIENTS, STRING, record

HEADLINE_SUM_COLUMNS = (
    "calories",
    "protein_g",
    "fat_g",
    "sugars_g",
    "cholesterol_mg",
    "dietary_fiber_g",
)
_ROLLUP_KEY_FIELDS = {"meal_month": STRING, "food_key": STRING}


def with_display_columns(items: DataFrame) -> DataFrame:
    """Add display columns missing from older schemas, defaulting measures to 0 and strings to null."""
    missing = [name for name in DISPLAY_COLUMNS if name not in items.columns]
    return items.withColumns(
        {
            name: F.lit(0.0) if name in MEASURES else F.lit(None).cast("string")
            for name in missing
        }
    )


def compute_headline_totals(items: DataFrame) -> DataFrame:
    """Aggregate the meal count, six nutrient sums and mean ``nutrition_density`` into one row in a single pass."""
    return with_display_columns(items).agg(
        F.count_distinct("image_id").alias("meals"),
        *(exact_total(F.col(name)).alias(name) for name in HEADLINE_SUM_COLUMNS),
        exact_mean(F.col("nutrition_density")).alias("nutrition_density"),
    )


def build_headline_metrics(items: DataFrame) -> DataFrame:
    """Unpivot the headline totals into eight rows of ``metric``, ``figure`` and ``display_text``."""
    display_texts = {
        "meals": F.col("meals").cast("string"),
        **{
            name: format_metric(F.col(name), grouped=True)
            for name in HEADLINE_SUM_COLUMNS
        },
        "nutrition_density": format_metric(F.col("nutrition_density")),
    }
    metrics = (
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).cast("double").alias("figure"),
            text.alias("display_text"),
        )
        for name, text in display_texts.items()
    )
    return compute_headline_totals(items).select(F.inline(F.array(*metrics)))


def compute_table_stats(items: DataFrame) -> DataFrame:
    """Return the row count, meal count, total calories and mean score as one row, to help detect duplicate loads."""
    return items.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("image_id").alias("n_meals"),
        total("calories").alias("calories"),
        _mean_score(),
    )


def calories_by_food(items: DataFrame) -> DataFrame:
    """Sum calories by ``food_item`` without normalising the label."""
    return (
        items.filter(F.col("food_item").isNotNull())
        .groupBy("food_item")
        .agg(total("calories").alias("calories"))
    )


def summarise_meals(items: DataFrame) -> DataFrame:
    """Return the item count, total calories and mean score of each meal."""
    by_meal = items.filter(F.col("image_id").isNotNull()).groupBy("image_id")
    return by_meal.agg(
        F.count("*").alias("n_items"),
        total("calories").alias("calories"),
        _mean_score(),
    )


def format_meal_captions(items: DataFrame) -> DataFrame:
    """Format each meal's total calories and mean score as display text."""
    by_meal = items.filter(F.col("image_id").isNotNull()).groupBy("image_id")
    return by_meal.agg(
        format_metric(exact_total(F.col("calories"))).alias("calories_text"),
        format_metric(exact_mean(F.col("nutrition_density"))).alias("density_text"),
    )


def compute_nutrition_rollup(items: DataFrame) -> DataFrame:
    """Aggregate metrics by month and food, by month, by food and overall, with ``grain`` identifying the level.

    A cube would expand every input row into four. Instead, sums are pre-aggregated by month and food before
    the rollup, and each meal is shuffled once, as a set of (month, food) keys.
    """
    month = F.col("meal_month")
    food = F.col("food_key")
    keyed_items = (
        with_meal_time(items)
        .withColumns(
            {
                "meal_month": format_month(F.col("meal_date")),
                "food_key": F.lower("food_item"),
            }
        )
        .fillna("unknown", list(_ROLLUP_KEY_FIELDS))
    )
    aggregations = {
        "n_items": F.count("*"),
        "n_scores": F.count("nutrition_density"),
        **{name: F.sum(name) for name in (*NUTRIENTS, "nutrition_density")},
    }
    partial_sums = (
        keyed_items.groupBy(*_ROLLUP_KEY_FIELDS)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            _expand_to_all_grains(F.array(F.struct(*_ROLLUP_KEY_FIELDS))), *aggregations
        )
    )
    meal_counts = (
        keyed_items.filter(F.col("image_id").isNotNull())
        .groupBy("image_id")
        .agg(F.collect_set(F.struct(*_ROLLUP_KEY_FIELDS)).alias("cells"))
        .select(_expand_to_all_grains(F.col("cells")))
        .groupBy(*_ROLLUP_KEY_FIELDS)
        .agg(F.count("*").alias("n_meals"))
    )
    grain = (
        F.when(month.isNotNull() & food.isNotNull(), "month_food")
        .when(month.isNotNull(), "month")
        .when(food.isNotNull(), "food")
        .otherwise("all")
    )
    return (
        partial_sums.unionByName(meal_counts, allowMissingColumns=True)
        .groupBy(grain.alias("grain"), *_ROLLUP_KEY_FIELDS)
        .agg(
            *(total(name).alias(name) for name in ("n_items", "n_meals", *NUTRIENTS)),
            F.try_divide(F.sum("nutrition_density"), F.sum("n_scores")).alias(
                "avg_density"
            ),
        )
    )


def _expand_to_all_grains(keys: Column) -> Column:
    """Explode ``keys`` into one row per (month, food), distinct month and distinct food, plus a grand total row."""
    months, foods = (F.array_distinct(keys[name]) for name in _ROLLUP_KEY_FIELDS)
    null_array = F.array(F.lit(None).cast("string"))
    # arrays_zip pads the shorter array with nulls, which mark the dimension that is rolled up.
    rollup_keys = (
        F.arrays_zip(*pair)
        for pair in (
            (months, null_array),
            (null_array, foods),
            (null_array, null_array),
        )
    )
    return F.inline(
        F.concat(
            keys,
            *(
                level.cast(ArrayType(record(**_ROLLUP_KEY_FIELDS)))
                for level in rollup_keys
            ),
        )
    )


def _mean_score() -> Column:
    return F.avg("nutrition_density").alias("avg_density")
