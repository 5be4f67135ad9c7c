"""Shared report views and data repairs for the legacy results table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.distributed.joins import skew_join
from mealspark.distributed.ordering import add_running_totals
from mealspark.distributed.workspace import materialize
from mealspark.functions.numbers import (
    greatest_common_divisor,
    round_columns_to_tenth,
    round_tenth,
)
from mealspark.functions.portions import scale_nutrients
from mealspark.functions.times import parse_time
from mealspark.operators.catalogue import lookup_nutrition
from mealspark.schemas import MEASURES, TYPED_HISTORY

# Composite key that identifies a stored meal.
STORED_MEAL_KEY = ("image_id", "image_path", "user_id", "time_text")


def with_meal_time(items: DataFrame) -> DataFrame:
    """Add ``meal_date``, parsing ``meal_time`` from ``time_text`` if absent. Both are null for invalid timestamps."""
    if "meal_time" not in items.columns:
        items = items.withColumn("meal_time", parse_time(F.col("time_text")))
    return items.withColumn("meal_date", F.col("meal_time").cast("date"))


def filter_diary_rows(items: DataFrame) -> DataFrame:
    """Keep items that have the user ID and valid meal time required by diary reports."""
    return with_meal_time(items).dropna(subset=["user_id", "meal_time"])


def filter_labelled_rows(items: DataFrame) -> DataFrame:
    """Keep labelled items and add ``food_key``, the lower-case label with no other normalisation."""
    return items.filter(F.col("food_item").isNotNull()).withColumn(
        "food_key", F.lower("food_item")
    )


def repair_types(history: DataFrame) -> DataFrame:
    """Parse timestamps and dates, and round measures to one decimal place to remove float32 precision error."""
    return (
        with_meal_time(history)
        .withColumns(round_columns_to_tenth(MEASURES))
        .select(*TYPED_HISTORY.names)
    )


def drop_rerun_copies(history: DataFrame) -> DataFrame:
    """Deduplicate reruns, keeping one run's worth of each meal's earliest rows, and add ``n_runs``.

    A rerun duplicates all of a meal's rows, whereas identical items duplicate only some. The number of runs
    is therefore the greatest common divisor of the occurrence counts of the meal's distinct rows.

    A first pass over hashes finds the few meals that may contain duplicates. Only those are compared in full, and
    duplicates are numbered across range partitions, so even a very large group is not confined to one task.
    """
    history = history.drop("n_runs")
    value_columns = [name for name in history.columns if name != "row_id"]
    meal_hash = F.xxhash64(*STORED_MEAL_KEY)
    duplicates = (
        history.groupBy(meal_hash.alias("suspect"), F.xxhash64(*value_columns))
        .count()
        .filter(F.col("count") > 1)
    )
    dup_hashes = materialize(duplicates.select("suspect").distinct(), "suspect-meals")
    unique, candidates = (
        history.join(dup_hashes, meal_hash == F.col("suspect"), how)
        for how in ("left_anti", "left_semi")
    )

    numbered = add_running_totals(
        candidates, value_columns, ["row_id"], {"copy_no": F.lit(1)}
    )
    run_counts = numbered.groupBy(*STORED_MEAL_KEY).agg(
        greatest_common_divisor(F.collect_set("copy_no_total")).alias("n_runs")
    )
    first_run = skew_join(numbered, run_counts, STORED_MEAL_KEY).filter(
        F.col("copy_no") * F.col("n_runs") <= F.col("copy_no_total")
    )
    return first_run.select(*history.columns, "n_runs").union(
        unique.withColumn("n_runs", F.lit(1))
    )


def restate_nutrients(history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Recompute nutrients, score and ingredients from each stored weight, adding ``restated`` and ``old_calories``.

    Rows without a label or weight keep their existing values.
    """
    facts = F.col("facts")
    is_restated = F.col("restated")
    amounts = scale_nutrients(F.col("weight_g"), facts)
    new_values = {name: round_tenth(f"fresh_{name}") for name in amounts} | {
        "ingredients": facts["ingredients"]
    }
    flagged = history.withColumns(
        {
            "restated": F.col("food_item").isNotNull()
            & F.col("estimated_weight_g").isNotNull(),
            "old_calories": F.col("calories"),
        }
    )
    lookup_input = flagged.withColumns(
        {
            "food_key": F.lower("food_item"),
            "weight_g": round_tenth("estimated_weight_g"),
        }
    )
    return (
        lookup_nutrition(lookup_input, catalogue)
        .withColumns({f"fresh_{name}": amount for name, amount in amounts.items()})
        .withColumns(
            {
                name: F.when(is_restated, value).otherwise(F.col(name))
                for name, value in new_values.items()
            }
        )
        .select(*flagged.columns)
    )
