"""Plans for writing, reading, truncating and repairing stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.distributed.workspace import new_temp_path
from mealspark.functions.times import format_timestamp
from mealspark.jobs.maintenance import (
    deduplicate_reruns,
    migrate_history,
    restate_history,
    update_catalogue,
)
from mealspark.operators.dashboard import compute_table_stats
from mealspark.plans import sql_parts as sql
from mealspark.schemas import (
    BOOLEAN,
    DOUBLE,
    HISTORY,
    INT,
    LONG,
    MEASURES,
    NUTRIENTS,
    STRING,
    record,
)
from mealspark.sources import meal_log
from mealspark.sources.inputs import input_path, read_input, read_inputs
from mealspark.sources.loads import LoadTable
from mealspark.sources.results import read_results
from mealspark.sources.tables import create_local_df


def scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results unchanged, or an empty DataFrame if the table is missing or empty."""
    return read_results(spark, input_path(data_dir, "nutrition_history"))


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored results to a new table, created on first write, and read them back."""
    table = LoadTable(spark, new_temp_path(spark, "results"), HISTORY)
    table.append(read_input(spark, data_dir, "nutrition_history"))
    return table.read()


STORED_RESULTS_SQL = "SELECT * FROM nutrition_history"


def rerun_append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table statistics after each of two runs of the same batch, for plain and idempotent appends."""
    batch_df = read_input(spark, data_dir, "nutrition_history")
    append_table, idempotent_table = (
        LoadTable(spark, new_temp_path(spark, "results"), HISTORY) for _ in range(2)
    )
    stats = []
    for run_no in (1, 2):
        append_table.append(batch_df)
        idempotent_table.append_missing(batch_df, ["row_id"])
        for write_mode, table in (("append", append_table), ("once", idempotent_table)):
            stats.append(
                {
                    "write_mode": write_mode,
                    "run_no": run_no,
                    **compute_table_stats(table.read()).first().asDict(),
                }
            )
    schema = record(
        write_mode=STRING,
        run_no=INT,
        n_rows=LONG,
        n_meals=LONG,
        calories=DOUBLE,
        avg_density=DOUBLE,
    )
    return create_local_df(spark, stats, schema)


STATS_AFTER_RERUNS_SQL = """
    SELECT write_mode, run_no, copies * n_rows AS n_rows, n_meals, copies * calories AS calories, avg_density
    FROM (VALUES ('append', 1, 1), ('append', 2, 2), ('once', 1, 1), ('once', 2, 1)) runs(write_mode, run_no, copies),
         (SELECT count(*) AS n_rows, count(DISTINCT image_id) AS n_meals, coalesce(sum(calories), 0) AS calories,
                 avg(nutrition_density) AS avg_density FROM nutrition_history)"""


def clear_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear a table while it is missing, populated and empty, then reload it. Return its state after each step."""
    batch_df = read_input(spark, data_dir, "nutrition_history")
    table = LoadTable(spark, new_temp_path(spark, "results"), HISTORY)
    actions = {"clear": table.clear, "fill": lambda: table.append(batch_df)}
    states = [
        (step_no, step_name, actions[step_name](), table.exists(), table.read().count())
        for step_no, step_name in enumerate(
            ("clear", "fill", "clear", "clear", "fill"), 1
        )
    ]
    schema = record(
        step_no=INT,
        step_name=STRING,
        cleared=BOOLEAN,
        table_exists=BOOLEAN,
        n_rows=LONG,
    )
    return create_local_df(
        spark, (dict(zip(schema.names, state)) for state in states), schema
    )


STATES_WHILE_CLEARING_SQL = """
    SELECT *, CASE WHEN step_name = 'fill' THEN (SELECT count(*) FROM nutrition_history) ELSE 0 END AS n_rows
    FROM (VALUES (1, 'clear', false, false), (2, 'fill', NULL, true), (3, 'clear', true, true),
                 (4, 'clear', true, true), (5, 'fill', NULL, true)) steps(step_no, step_name, cleared, table_exists)"""


def write_meal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, overwrite and append to the CSV meal log, then read it back and count the copies of each record.

    Empty strings are written as nulls, which is how most CSV readers interpret them anyway.
    """
    meals_df = read_input(spark, data_dir, "meal_log").replace("", None)
    log_dir = new_temp_path(spark, "meal-log")
    for overwrite in (False, True, False):
        meal_log.write_meal_log(meals_df, log_dir, overwrite)
    time_text = format_timestamp(F.col("meal_time")).alias("time_text")
    record_key = ("image_id", "user_id", time_text, "image_path", "plate_diameter_cm")
    return (
        meal_log.read_meal_log(spark, log_dir)
        .groupBy(*record_key)
        .agg(F.count("*").alias("n_copies"))
    )


WRITTEN_LOG_RECORDS_SQL = """
    SELECT nullif(image_id, '') AS image_id, nullif(user_id, '') AS user_id,
           strftime(meal_time, '%Y-%m-%d %H:%M:%S') AS time_text, nullif(image_path, '') AS image_path,
           plate_diameter_cm, 2 * count(*) AS n_copies
    FROM meal_log GROUP BY ALL"""


def migrate_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy history to a typed table partitioned by date."""
    return migrate_history(
        read_input(spark, data_dir, "nutrition_history"),
        new_temp_path(spark, "migrated"),
    )


TYPED_RESULTS_SQL = f"""
    SELECT row_id, image_id, user_id, meal_time, meal_date, image_path, food_item,
           {sql.select_list({name: sql.round_to_tenth(name) for name in MEASURES})}, ingredients
    FROM {sql.HISTORY}"""


def undo_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates that reruns appended to the legacy history, and add each meal's run count."""
    deduped_df = deduplicate_reruns(
        read_input(spark, data_dir, "nutrition_history"),
        new_temp_path(spark, "cleaned"),
    )
    return deduped_df.select(
        "row_id",
        "image_id",
        "user_id",
        "time_text",
        "image_path",
        "food_item",
        "calories",
        "n_runs",
    )


DEDUPLICATED_RERUNS_SQL = f"""
    WITH sets AS (
        SELECT *, row_number() OVER (copy_set ORDER BY row_id) AS copy_no, count(*) OVER copy_set AS size
        FROM nutrition_history
        WINDOW copy_set AS (
            PARTITION BY image_id, user_id, time_text, image_path, food_item, {sql.MEASURE_LIST}, ingredients)),
    meals AS (
        SELECT *, list(DISTINCT size) OVER (PARTITION BY image_id, user_id, time_text, image_path) AS sizes
        FROM sets)
    SELECT row_id, image_id, user_id, time_text, image_path, food_item, calories,
           list_reduce(sizes, lambda a, b: gcd(a, b)) AS n_runs
    FROM meals WHERE copy_no <= size / n_runs"""


def restate_stored_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the legacy history's nutrients from its stored weights and the current catalogue."""
    history_df, catalogue_df = read_inputs(
        spark, data_dir, "nutrition_history", "food_catalogue"
    )
    restated_df = restate_history(
        history_df, catalogue_df, new_temp_path(spark, "restated")
    )
    recomputed_columns = (*NUTRIENTS, "nutrition_density", "ingredients")
    return restated_df.select(
        "row_id", "food_item", "restated", "old_calories", *recomputed_columns
    )


_RESTATED_COLUMNS = {
    name: f"if(restated, {expr}, h.{name})"
    for name, expr in sql.nutrients(sql.round_to_tenth("estimated_weight_g")).items()
}

RESTATED_NUTRIENTS_SQL = f"""
    SELECT row_id, food_item, food_item IS NOT NULL AND estimated_weight_g IS NOT NULL AS restated,
           h.calories AS old_calories, {sql.select_list(_RESTATED_COLUMNS)}
    FROM nutrition_history h {sql.join_catalogue("food_item")}"""


def merge_catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid records from the change feed into the food catalogue."""
    catalogue_df, changes_df = read_inputs(
        spark, data_dir, "food_catalogue", "catalogue_changes"
    )
    return update_catalogue(
        catalogue_df,
        changes_df,
        new_temp_path(spark, "catalogue"),
        new_temp_path(spark, "rejected-changes"),
    )


MERGED_CATALOGUE_SQL = f"""
    WITH latest AS (
        FROM {sql.VALID_CHANGES}
        QUALIFY row_number() OVER (PARTITION BY food_key ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT * FROM food_catalogue WHERE food_key NOT IN (SELECT food_key FROM latest)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, change_kind) FROM latest WHERE change_kind = 'upsert'"""
