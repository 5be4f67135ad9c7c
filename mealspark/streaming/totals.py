"""Running totals maintained by Spark streaming aggregations.

Totals stay exact however late rows arrive. Set ``remember`` to bound state with a TTL; see :func:`deduplicate_stream`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealspark.functions.numbers import exact_total
from mealspark.functions.times import hour_start
from mealspark.operators.payloads import explode_items, flatten_items
from mealspark.schemas import DATE, DOUBLE, LONG, MEAL_LOG, STRING, TIME, record
from mealspark.sources.loads import LOAD_COLUMN, LoadTable
from mealspark.sources.tables import PartitionedTable
from mealspark.streaming.runner import deduplicate_stream, start_stream


def food_totals_table(spark: SparkSession, path: str) -> LoadTable:
    """Return the table backing the live calories-by-food chart."""
    return LoadTable(
        spark, path, record(food_item=STRING, n_items=LONG, calories=DOUBLE)
    )


def follow_food_totals(
    payloads: DataFrame,
    target: str,
    state_folder: str,
    interval: str | None = None,
    remember: str | None = None,
) -> StreamingQuery:
    """Maintain item counts and calorie totals per label from a stream of JSON payloads, deduplicated by ID."""
    table = food_totals_table(payloads.sparkSession, target)
    deduped_df = deduplicate_stream(
        payloads.select("payload_id", "ml_json"), ["payload_id"], remember
    )
    totals_df = (
        flatten_items(explode_items(deduped_df))
        .filter(F.col("food_item").isNotNull())
        .groupBy("food_item")
        .agg(
            F.count("*").alias("n_items"),
            exact_total(F.col("calories")).alias("calories"),
        )
    )

    def upsert_batch(updates_df: DataFrame, change_id: str) -> None:
        table.upsert(
            change_id,
            updates_df.withColumn(LOAD_COLUMN, F.lit("current")),
            ["food_item"],
        )

    return start_stream(totals_df, state_folder, upsert_batch, interval, "update")


def hourly_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of hourly meal logging metrics, partitioned by date."""
    schema = record(
        hour_start=TIME, n_meals=LONG, n_users=LONG, n_photos=LONG, meal_date=DATE
    )
    return PartitionedTable(spark, path, schema, "meal_date")


def follow_hourly_logging(
    meals: DataFrame,
    target: str,
    state_folder: str,
    interval: str | None = None,
    remember: str | None = None,
) -> StreamingQuery:
    """Maintain exact distinct counts of log rows, users and photos per clock hour.

    Structured Streaming does not support distinct aggregations, so the input is unpivoted to one row per metric,
    deduplicated on (hour, metric, value), and then counted.
    """
    table = hourly_table(meals.sparkSession, target)
    # Adding zero normalizes -0.0 to 0.0, so equal rows serialize to the same JSON.
    row_struct = F.struct(*MEAL_LOG.names).withField(
        "plate_diameter_cm", F.col("plate_diameter_cm") + 0.0
    )
    metric_exprs = {
        "n_meals": F.to_json(row_struct),
        "n_users": F.col("user_id"),
        "n_photos": F.col("image_path"),
    }
    unpivoted_df = (
        meals.filter(F.col("meal_time").isNotNull())
        .withColumns({"hour_start": hour_start(F.col("meal_time")), **metric_exprs})
        .unpivot("hour_start", list(metric_exprs), "figure", "value")
        .filter(F.col("value").isNotNull())
    )
    hourly_df = (
        deduplicate_stream(unpivoted_df, unpivoted_df.columns, remember)
        .groupBy("hour_start")
        .agg(
            *(
                F.count_if(F.col("figure") == metric).alias(metric)
                for metric in metric_exprs
            )
        )
        .withColumn("meal_date", F.col("hour_start").cast("date"))
    )

    def upsert_batch(updates_df: DataFrame, change_id: str) -> None:
        table.upsert(change_id, updates_df, ["hour_start"])

    return start_stream(hourly_df, state_folder, upsert_batch, interval, "update")
