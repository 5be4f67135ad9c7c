"""The analysis service's JSON format: an array with one twelve-field object per food."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from mealspark.schemas import JSON_ITEM, STRING

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_array(payload: Column, element_type: DataType) -> Column:
    """Parse a JSON array, returning null unless the entire ``payload`` is one valid array.

    ``from_json`` stops after the first complete value and ignores trailing content. To detect that, the payload
    is wrapped in an outer array and followed by a sentinel element. The sentinel holds the payload's own hash, which
    the payload cannot forge, so it only parses as the second element if there is no trailing content.
    """
    sentinel = F.md5(payload)
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(',[{"food_item":"'), sentinel, F.lit('"}]]')
    )
    outer_array = F.from_json(
        wrapped_json, ArrayType(ArrayType(element_type)), _STRICT_JSON_OPTIONS
    )

    def has_sentinel(parsed: Column) -> Column:
        return F.get(F.get(parsed, 1), 0)["food_item"] == sentinel

    # Validate with an array filter, because a CASE expression would parse the payload twice.
    validated = F.get(F.filter(F.array(outer_array), has_sentinel), 0)
    return F.get(validated, 0)


def parse_items(payload: Column) -> Column:
    """Parse a payload into an array of item structs; missing fields are null and unknown fields are ignored."""
    return _parse_array(payload, JSON_ITEM)


def extract_field_names(payload: Column) -> Column:
    """Return the distinct field names across all objects in a payload, including fields with null values."""
    objects = _parse_array(payload, MapType(STRING, STRING))
    return F.array_distinct(F.flatten(F.transform(objects, F.map_keys)))


def serialize_item(fields: dict[str, Column]) -> Column:
    """Serialize an item as a JSON object with all twelve fields in schema order, including nulls."""
    item = F.struct(*(fields[name].alias(name) for name in JSON_ITEM.names))
    return F.to_json(item, {"ignoreNullFields": "false"})
