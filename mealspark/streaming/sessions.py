"""Sessionization: group a user's photos taken close together in time, such as courses and second helpings.

Spark's streaming session windows either drop late rows at a watermark or emit all sessions in every batch.
Instead, the session table serves as the state: each batch is merged with its users' sessions within the gap.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealspark.distributed.workspace import materialize
from mealspark.functions.times import seconds_between
from mealspark.schemas import DATE, LONG, STRING, TIME, record
from mealspark.sources.tables import PartitionedTable
from mealspark.streaming.runner import start_stream

SESSION_GAP_SECONDS = 30 * 60
_SESSIONS_SCHEMA = record(
    user_id=STRING, session_start=TIME, session_end=TIME, n_rows=LONG, end_date=DATE
)


def session_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the session table, partitioned by session end date."""
    return PartitionedTable(spark, path, _SESSIONS_SCHEMA, "end_date")


def _merge_intervals(intervals_df: DataFrame, group: str) -> DataFrame:
    return (
        intervals_df.groupBy("user_id", group)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_rows").alias("n_rows"),
            F.max("session_end").cast("date").alias("end_date"),
        )
        .drop(group)
    )


def _build_partial_sessions(meals: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate rows into time buckets as wide as the session gap.

    Rows in one bucket always share a session, so even the most active user yields few partial sessions per day.
    """
    meal_time = F.col("meal_time")
    bucket = F.floor(
        seconds_between(F.lit("1970-01-01").cast(TIME), meal_time) / gap_seconds
    )
    events_df = meals.withColumns(
        {
            "slot": bucket,
            "session_start": meal_time,
            "session_end": meal_time,
            "n_rows": F.lit(1),
        }
    )
    return _merge_intervals(events_df, "slot")


def _merge(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's intervals that are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        seconds_between(prev_max_end, F.col("session_start")) <= gap_seconds, 0
    ).otherwise(1)
    numbered_df = intervals_df.withColumn("opens", is_new_session).withColumn(
        "session_no", F.sum("opens").over(window)
    )
    return _merge_intervals(numbered_df, "session_no")


def follow_sessions(
    meals: DataFrame,
    target: str,
    state_folder: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the session table. A late row can extend a session or merge two, replacing the originals."""
    table = session_table(meals.sparkSession, target)

    def upsert_batch(batch_df: DataFrame, change_id: str) -> None:
        gap = F.make_dt_interval(secs=F.lit(gap_seconds))
        user_bounds_df = batch_df.groupBy("user_id").agg(
            (F.min("meal_time") - gap).alias("earliest"),
            (F.max("meal_time") + gap).alias("latest"),
        )
        min_end_date = batch_df.agg((F.min("meal_time") - gap).cast("date")).first()[0]
        if not table.begin(change_id) or min_end_date is None:
            return
        existing_df = (
            table.scan()
            .filter(F.col("end_date") >= min_end_date)
            .join(user_bounds_df, "user_id")
        )
        overlapping_df = existing_df.filter(
            "session_end >= earliest AND session_start <= latest"
        ).select(*_SESSIONS_SCHEMA.names)
        merged_df = _merge(
            overlapping_df.unionByName(_build_partial_sessions(batch_df, gap_seconds)),
            gap_seconds,
        )
        deltas_df = merged_df.withColumn("change", F.lit(1)).unionByName(
            overlapping_df.withColumn("change", F.lit(-1))
        )
        changes_df = (
            deltas_df.groupBy(*_SESSIONS_SCHEMA.names)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        changes_df = materialize(changes_df, "changed-sessions")
        # Rewrite only the date partitions with inserted or deleted sessions.
        partitions = table.partitions_of(changes_df)
        unchanged_df = table.scan(partitions).join(
            changes_df.filter("change < 0"), ["user_id", "session_start"], "left_anti"
        )
        table.rewrite(
            change_id,
            partitions,
            unchanged_df.unionByName(changes_df.filter("change > 0").drop("change")),
        )

    return start_stream(
        meals.select("user_id", "meal_time").dropna(),
        state_folder,
        upsert_batch,
        interval,
    )
