"""Plans that run the streaming jobs until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from mealspark.distributed.workspace import new_temp_path
from mealspark.plans import sql_parts as sql
from mealspark.plans.payloads import PARSED_ITEMS_SQL
from mealspark.sources.inputs import read_inputs, stream_input
from mealspark.streaming.alerts import alert_table, follow_calorie_alerts
from mealspark.streaming.matching import follow_photo_matches, match_table
from mealspark.streaming.results import start_upload_stream, outcome_table
from mealspark.streaming.sessions import follow_sessions, session_table
from mealspark.streaming.totals import (
    follow_food_totals,
    follow_hourly_logging,
    food_totals_table,
    hourly_table,
)


def stream_upload_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end upload-to-nutrition stream and return the outcome of each upload."""
    class_names_df, catalogue_df = read_inputs(
        spark, data_dir, "class_names", "food_catalogue"
    )
    results_dir, outcomes_dir, checkpoint_dir, photo_root = (
        new_temp_path(spark, name)
        for name in ("results", "outcomes", "state", "photos")
    )
    uploads_df = stream_input(spark, data_dir, "uploads")
    start_upload_stream(
        uploads_df,
        class_names_df,
        catalogue_df,
        results_dir,
        outcomes_dir,
        checkpoint_dir,
        photo_root=photo_root,
    ).awaitTermination()
    return outcome_table(spark, outcomes_dir).read()


def stream_calories_by_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the service's JSON responses into totals for the live calories-by-food chart."""
    output_dir = new_temp_path(spark, "food-totals")
    checkpoint_dir = new_temp_path(spark, "state")
    follow_food_totals(
        stream_input(spark, data_dir, "item_payloads"), output_dir, checkpoint_dir
    ).awaitTermination()
    return food_totals_table(spark, output_dir).read()


PAYLOAD_FOOD_TOTALS_SQL = f"""
    SELECT item.food_item, count(*) AS n_items, coalesce(sum(item.calories), 0) AS calories
    FROM {PARSED_ITEMS_SQL} WHERE item.food_item IS NOT NULL GROUP BY 1"""


def stream_hourly_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the meals, users and photos logged per hour."""
    output_dir = new_temp_path(spark, "hours")
    checkpoint_dir = new_temp_path(spark, "state")
    follow_hourly_logging(
        stream_input(spark, data_dir, "meal_log"), output_dir, checkpoint_dir
    ).awaitTermination()
    return hourly_table(spark, output_dir).read()


HOURLY_LOGGING_SQL = """
    SELECT date_trunc('hour', meal_time) AS hour_start, count(*) AS n_meals, count(DISTINCT user_id) AS n_users,
           count(DISTINCT image_path) AS n_photos
    FROM (SELECT DISTINCT * FROM meal_log WHERE meal_time IS NOT NULL) GROUP BY 1"""


def stream_eating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's logged meals."""
    output_dir = new_temp_path(spark, "sessions")
    checkpoint_dir = new_temp_path(spark, "state")
    follow_sessions(
        stream_input(spark, data_dir, "meal_log"), output_dir, checkpoint_dir
    ).awaitTermination()
    return session_table(spark, output_dir).read()


EATING_SESSIONS_SQL = """
    WITH steps AS (
        SELECT user_id, meal_time, meal_time - lag(meal_time) OVER (PARTITION BY user_id ORDER BY meal_time) AS gap
        FROM meal_log WHERE user_id IS NOT NULL AND meal_time IS NOT NULL)
    SELECT user_id, min(meal_time) AS session_start, max(meal_time) AS session_end, count(*) AS n_rows
    FROM (SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY meal_time) AS sitting
          FROM steps)
    GROUP BY user_id, sitting"""


def stream_calorie_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first item per user and day at which the running total exceeds 2,000 kilocalories."""
    output_dir = new_temp_path(spark, "alerts")
    checkpoint_dir = new_temp_path(spark, "state")
    follow_calorie_alerts(
        stream_input(spark, data_dir, "nutrition_history"), output_dir, checkpoint_dir
    ).awaitTermination()
    return alert_table(spark, output_dir).read()


CALORIE_ALERTS_SQL = f"""
    WITH running AS (
        SELECT *, coalesce({sql.to_integer_tenths("calories")}, 0) AS tenths,
               sum(tenths) OVER (user_day ORDER BY meal_time, row_id) AS so_far, sum(tenths) OVER user_day AS all_day
        FROM {sql.HISTORY} WHERE user_id IS NOT NULL AND meal_time IS NOT NULL
        WINDOW user_day AS (PARTITION BY user_id, meal_date))
    SELECT user_id, meal_date, row_id, meal_time AS alert_time, so_far / 10 AS calories_at_alert,
           all_day / 10 AS day_calories
    FROM running WHERE so_far > 20000
    QUALIFY row_number() OVER (PARTITION BY user_id, meal_date ORDER BY meal_time, row_id) = 1"""


def stream_match_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match meals to their photo files and report each meal as ready, delayed or still waiting."""
    output_dir = new_temp_path(spark, "matches")
    checkpoint_dir = new_temp_path(spark, "state")
    meals_df = stream_input(spark, data_dir, "meal_log")
    photos_df = stream_input(spark, data_dir, "photos")
    follow_photo_matches(
        meals_df, photos_df, output_dir, checkpoint_dir
    ).awaitTermination()
    return match_table(spark, output_dir).read()


PHOTO_MATCHES_SQL = """
    SELECT image_id, meal_time, image_path, modified_at,
           CASE WHEN modified_at IS NULL THEN 'waiting' WHEN modified_at > meal_time THEN 'delayed'
                ELSE 'ready' END AS match_status,
           CASE match_status WHEN 'delayed' THEN date_diff('second', meal_time, modified_at)
                             WHEN 'ready' THEN 0 END AS wait_seconds
    FROM meal_log LEFT JOIN photos USING (image_path)"""
