"""Calorie alerts: one per user and day, at the first item that takes the running total over the daily budget."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealspark.distributed.joins import skew_join
from mealspark.distributed.ordering import add_running_totals
from mealspark.functions.numbers import to_tenths
from mealspark.functions.times import week_start
from mealspark.operators.history import filter_diary_rows
from mealspark.schemas import DATE, DOUBLE, LONG, STRING, TIME, record
from mealspark.sources import folders
from mealspark.sources.loads import LOAD_COLUMN
from mealspark.sources.tables import PartitionedTable, new_staging_path
from mealspark.streaming.runner import start_stream

DAILY_BUDGET = 2000.0
_USER_DAY_KEYS = ("user_id", "meal_date", "week_start")
_ALERTS_SCHEMA = record(
    user_id=STRING,
    meal_date=DATE,
    row_id=LONG,
    alert_time=TIME,
    calories_at_alert=DOUBLE,
    day_calories=DOUBLE,
    week_start=DATE,
)


def alert_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the alert table, partitioned by week."""
    return PartitionedTable(spark, path, _ALERTS_SCHEMA, "week_start")


def _select_alert_inputs(items: DataFrame) -> DataFrame:
    """Select the columns needed for alerts. Items without calories cannot affect an alert and are dropped."""
    return (
        filter_diary_rows(items)
        .withColumns(
            {
                "week_start": week_start(F.col("meal_date")),
                "tenths": to_tenths(F.col("calories")),
            }
        )
        .filter(F.col("tenths") != 0)
        .select(*_USER_DAY_KEYS, "meal_time", "row_id", "tenths")
    )


def _record(
    entries: DataFrame, weeks: set[str], ledger_path: str, change_id: str
) -> DataFrame:
    """Append a batch to the ledger and return all entries for its weeks. A replay appends only the missing weeks."""
    spark = entries.sparkSession
    staging_path = new_staging_path(ledger_path)
    entries.hint("rebalance", "week_start").write.partitionBy("week_start").parquet(
        staging_path
    )
    partition_names = [f"week_start={week}" for week in weeks]
    for name in partition_names:
        if not folders.exists(
            spark, load_path := f"{ledger_path}/{name}/{LOAD_COLUMN}={change_id}"
        ):
            folders.move(spark, f"{staging_path}/{name}", load_path)
    reader = spark.read.schema(entries.schema).option("basePath", ledger_path)
    return reader.parquet(*(f"{ledger_path}/{name}" for name in partition_names)).drop(
        LOAD_COLUMN
    )


def _at_risk(entries: DataFrame, budget: float) -> DataFrame:
    """Filter entries to the user-days that could exceed the budget, so only those need sorting."""
    candidate_days = (
        entries.groupBy(*_USER_DAY_KEYS)
        .agg((F.sum(F.abs("tenths")) / 10 > budget).alias("at_risk"))
        .filter("at_risk")
    )
    return skew_join(entries, candidate_days, _USER_DAY_KEYS, "left_semi")


def _find_first_over_budget(entries: DataFrame, budget: float) -> DataFrame:
    running_totals = add_running_totals(
        entries, _USER_DAY_KEYS, ["meal_time", "row_id"], {"eaten": F.col("tenths")}
    )
    alert = F.struct(
        F.col("meal_time").alias("alert_time"),
        "row_id",
        (F.col("eaten") / 10).alias("calories_at_alert"),
        (F.col("eaten_total") / 10).alias("day_calories"),
    )
    over_budget = running_totals.filter(F.col("eaten") / 10 > budget)
    return (
        over_budget.groupBy(*_USER_DAY_KEYS)
        .agg(F.min(alert).alias("first"))
        .select(*_USER_DAY_KEYS, "first.*")
    )


def follow_calorie_alerts(
    items: DataFrame,
    target: str,
    state_folder: str,
    budget: float = DAILY_BUDGET,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the alert table from a stream of stored items.

    A late-arriving item can move an alert to an earlier item, so all entries are retained in a ledger under
    ``state_folder``, and each micro-batch recomputes the affected user-days.
    """
    if budget < 0:
        raise ValueError("The budget cannot be negative")
    spark = items.sparkSession
    table = alert_table(spark, target)
    ledger_path = f"{state_folder}/ledger"

    def process_batch(batch: DataFrame, change_id: str) -> None:
        weeks = table.partitions_of(batch)
        if not table.begin(change_id) or not weeks:
            return
        ledger_entries = _record(batch, weeks, ledger_path, change_id)
        affected_keys = batch.select(*_USER_DAY_KEYS).distinct()
        candidates = _at_risk(
            skew_join(ledger_entries, affected_keys, _USER_DAY_KEYS, "left_semi"),
            budget,
        )
        unchanged_alerts = skew_join(
            table.scan(weeks), affected_keys, _USER_DAY_KEYS, "left_anti"
        )
        table.rewrite(
            change_id,
            weeks,
            unchanged_alerts.unionByName(_find_first_over_budget(candidates, budget)),
        )

    return start_stream(
        _select_alert_inputs(items), state_folder, process_batch, interval
    )
