"""Parse and serialise the analysis service's JSON payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.distributed.ordering import add_running_totals
from mealspark.functions.item_json import (
    extract_field_names,
    parse_items,
    serialize_item,
)
from mealspark.functions.numbers import round_tenth
from mealspark.schemas import DISPLAY_COLUMNS, MEASURES

ITEMS_PER_PART = 1000


def explode_items(payloads: DataFrame) -> DataFrame:
    """Explode ``ml_json`` into one row per object, with its position ``item_idx`` and the struct ``item``.

    Empty payloads and invalid JSON produce no rows.
    """
    exploded_items = F.posexplode(parse_items(F.col("ml_json"))).alias(
        "item_idx", "item"
    )
    return payloads.select(*payloads.drop("ml_json").columns, exploded_items)


def flatten_items(exploded: DataFrame) -> DataFrame:
    """Flatten the ``item`` struct into the result columns, renaming ``annotated_path`` to ``image_path``."""
    overlay_path = F.col("item.annotated_path").alias("image_path")
    return exploded.select(
        *exploded.drop("item").columns,
        overlay_path,
        *(f"item.{name}" for name in DISPLAY_COLUMNS),
    )


def items_from_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate redelivered payloads and return one result row per food item."""
    exploded = explode_items(payloads.distinct())
    return flatten_items(
        exploded.select(
            "payload_id", "item_idx", "image_id", "user_id", "meal_time", "item"
        )
    )


def conform_payloads(payloads: DataFrame) -> DataFrame:
    """Conform payload items from any service version to the eleven display columns.

    A measure absent from the entire payload did not exist in that version's schema and defaults to 0. A measure
    present in the payload stays null for items that have no value.
    """
    item = F.col("item")
    display_exprs = {name: item[name] for name in DISPLAY_COLUMNS}
    for name in MEASURES:
        display_exprs[name] = F.when(
            F.array_contains("named", name), item[name]
        ).otherwise(0.0)
    deduplicated = (
        payloads.select("payload_id", "ml_json")
        .distinct()
        .withColumn("named", extract_field_names(F.col("ml_json")))
    )
    columns = (expr.alias(name) for name, expr in display_exprs.items())
    return explode_items(deduplicated).select("payload_id", "item_idx", *columns)


def _serialise_items(history: DataFrame) -> DataFrame:
    """Serialise each meal row to ``json`` before any shuffle. The value is null for unlabelled rows."""
    fields = {
        name: round_tenth(name) if name in MEASURES else F.col(name)
        for name in DISPLAY_COLUMNS
    }
    item_json = F.when(
        F.col("food_item").isNotNull(),
        serialize_item({**fields, "annotated_path": F.col("image_path")}),
    )
    return history.filter(F.col("image_id").isNotNull()).select(
        "image_id", "row_id", item_json.alias("json")
    )


def _collect_json_arrays(serialised: DataFrame, *group_keys: str) -> DataFrame:
    json_objects = F.sort_array(
        F.collect_list(F.when(F.col("json").isNotNull(), F.struct("row_id", "json")))
    )["json"]
    json_array = F.concat(F.lit("["), F.array_join(json_objects, ","), F.lit("]"))
    return serialised.groupBy(*group_keys).agg(
        F.count("json").alias("n_items"), json_array.alias("ml_json")
    )


def items_to_payloads(history: DataFrame) -> DataFrame:
    """Serialise each meal's labelled items to one JSON array in stored order, or ``[]`` if it has none.

    Each array is built in a single task. If an ID may have too many rows for one task, use :func:`items_to_parts`.
    """
    return _collect_json_arrays(_serialise_items(history), "image_id")


def items_to_parts(
    history: DataFrame, items_per_part: int = ITEMS_PER_PART
) -> DataFrame:
    """Like :func:`items_to_payloads`, but split each meal into size-limited arrays with a zero-based ``part_no``."""
    is_item = F.col("json").isNotNull().cast("long")
    numbered = add_running_totals(
        _serialise_items(history), ["image_id"], ["row_id"], {"item_no": is_item}
    )
    part_no = F.floor(F.greatest(F.col("item_no") - 1, F.lit(0)) / items_per_part)
    return _collect_json_arrays(
        numbered.withColumn("part_no", part_no), "image_id", "part_no"
    )
