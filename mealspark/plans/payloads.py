"""Queries that parse and serialize the analysis service's JSON payloads."""

from pyspark.sql import DataFrame, SparkSession

from mealspark.operators import payloads
from mealspark.plans import sql_parts as sql
from mealspark.schemas import JSON_ITEM, MEASURES
from mealspark.sources.inputs import read_input

_ITEM_TYPES = ", ".join(
    f'"{field.name}": "{field.dataType.simpleString()}"' for field in JSON_ITEM
)
PARSED_ITEMS_SQL = f"""(
    SELECT *, (generate_subscripts(items, 1) - 1)::INT AS item_idx, unnest(items) AS item
    FROM (SELECT DISTINCT *, if(json_valid(ml_json), ml_json, '[]') AS valid_json,
                 from_json(valid_json, '[{{{_ITEM_TYPES}}}]') AS items
          FROM item_payloads))"""


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payload into one row per item struct. Duplicate deliveries are retained."""
    return payloads.explode_items(read_input(spark, data_dir, "item_payloads"))


DELIVERED_OBJECTS_SQL = f"""
    SELECT p.* EXCLUDE (ml_json), item_idx, item FROM item_payloads p JOIN {PARSED_ITEMS_SQL} USING (payload_id)"""


def flatten_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every delivered item into the result table's fifteen scalar columns, ready to append."""
    return payloads.flatten_items(explode_items(spark, data_dir)).drop(
        "payload_id", "item_idx"
    )


DELIVERED_RESULT_ROWS_SQL = f"""
    SELECT image_id, user_id, meal_time, item.annotated_path AS image_path, item.* EXCLUDE (annotated_path)
    FROM ({DELIVERED_OBJECTS_SQL})"""


def items_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deduplicated payloads into one result row per food item."""
    return payloads.items_from_payloads(read_input(spark, data_dir, "item_payloads"))


PARSED_RESULT_ROWS_SQL = f"""
    SELECT payload_id, item_idx, image_id, user_id, meal_time, item.annotated_path AS image_path,
           item.* EXCLUDE (annotated_path)
    FROM {PARSED_ITEMS_SQL}"""


def conform_display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform payloads from different service versions to the eleven-column display schema."""
    return payloads.conform_payloads(read_input(spark, data_dir, "item_payloads"))


_CONFORMED_MEASURES = {
    name: f"if(len(json_extract(valid_json, '$[*].{name}')) > 0, item.{name}, 0)"
    for name in MEASURES
}

DISPLAY_ROWS_SQL = f"""
    SELECT payload_id, item_idx, item.food_item, {sql.select_list(_CONFORMED_MEASURES)}, item.ingredients
    FROM {PARSED_ITEMS_SQL}"""


def items_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored meal's items as a JSON array in the service's format."""
    return payloads.items_to_payloads(read_input(spark, data_dir, "nutrition_history"))


MEAL_JSON_SQL = f"""
    SELECT image_id, count(food_item) AS n_items,
           coalesce(to_json(list(struct_pack(
               food_item, {", ".join(f"{name} := {sql.round_to_tenth(name)}" for name in MEASURES)},
               ingredients, annotated_path := image_path
           ) ORDER BY row_id) FILTER (food_item IS NOT NULL))::VARCHAR, '[]') AS ml_json
    FROM nutrition_history WHERE image_id IS NOT NULL GROUP BY image_id"""
