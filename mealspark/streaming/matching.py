"""Join log rows with photo files that arrive separately, in either order and arbitrarily late.

A stream-stream outer join needs a time bound, and would keep all meals that share a stock photo under one state
key. Instead, a matched meal is written once and never read again. New meals are joined by path with previously seen
photos, and a batch's pending meals are rewritten only when a new photo matches one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealspark.distributed.joins import filter_by_keys
from mealspark.functions.times import seconds_between
from mealspark.schemas import LONG, STRING, TIME, record
from mealspark.sources.loads import LOAD_COLUMN, LoadTable
from mealspark.streaming.ledger import BatchLog
from mealspark.streaming.runner import start_stream

WAITING = "waiting"
_MEAL_COLUMNS = ("image_id", "meal_time", "image_path")
_ARRIVALS_SCHEMA = record(image_path=STRING, modified_at=TIME)
_MATCHES_SCHEMA = record(
    image_id=STRING,
    meal_time=TIME,
    image_path=STRING,
    modified_at=TIME,
    match_status=STRING,
    wait_seconds=LONG,
)


def match_table(spark: SparkSession, path: str) -> LoadTable:
    """Return the meal-photo match table. Each batch writes one load of matched meals and one of pending meals."""
    return LoadTable(spark, path, _MATCHES_SCHEMA)


def match_photos(meals: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Left-join meals to their photo's ``modified_at`` and label each as 'ready', 'delayed' or 'waiting'."""
    meal_time = F.col("meal_time")
    arrival_time = F.col("modified_at")
    status = (
        F.when(arrival_time.isNull(), WAITING)
        .when(arrival_time > meal_time, "delayed")
        .otherwise("ready")
    )
    wait_seconds = F.when(
        arrival_time > meal_time, seconds_between(meal_time, arrival_time)
    ).when(arrival_time.isNotNull(), 0)
    joined = meals.join(arrivals, "image_path", "left")
    return joined.select(
        *_MEAL_COLUMNS,
        arrival_time,
        status.alias("match_status"),
        wait_seconds.alias("wait_seconds"),
    )


def follow_photo_matches(
    meals: DataFrame,
    photos: DataFrame,
    target: str,
    state_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the match table from a stream of log rows and a stream of photo files."""
    spark = meals.sparkSession
    table = match_table(spark, target)
    arrival_log = BatchLog(
        spark, f"{state_folder}/arrivals", _ARRIVALS_SCHEMA, "image_path"
    )

    def process_batch(batch: DataFrame, change_id: str) -> None:
        if not table.begin(change_id):
            return
        new_meals = batch.filter("NOT is_photo").select(*_MEAL_COLUMNS)
        new_photos = batch.filter("is_photo").to(_ARRIVALS_SCHEMA)
        arrival_log.record(new_photos, change_id)
        pending_meals = table.scan().filter(F.col(LOAD_COLUMN).startswith(WAITING))
        affected_loads = (
            table.partitions_of(filter_by_keys(pending_meals, new_photos, "image_path"))
            if table.exists()
            else set()
        )
        available_photos = new_photos.unionByName(
            arrival_log.earlier(new_meals, change_id)
        )
        matches = match_photos(
            new_meals.union(table.scan(affected_loads).select(*_MEAL_COLUMNS)),
            available_photos,
        )
        load_id = F.when(
            F.col("match_status") == WAITING, f"{WAITING}-{change_id}"
        ).otherwise(change_id)
        table.rewrite(
            change_id,
            {*affected_loads, f"{WAITING}-{change_id}", change_id},
            matches.withColumn(LOAD_COLUMN, load_id),
        )

    meal_events = meals.select(*_MEAL_COLUMNS, F.lit(False).alias("is_photo"))
    photo_events = photos.select(*_ARRIVALS_SCHEMA.names, F.lit(True).alias("is_photo"))
    return start_stream(
        meal_events.unionByName(photo_events, allowMissingColumns=True),
        state_folder,
        process_batch,
        interval,
    )
