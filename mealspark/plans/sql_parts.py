"""DuckDB SQL fragments shared by the reference queries."""

from mealspark.schemas import MEASURES, PER_100G_COLUMNS

MEASURE_LIST = ", ".join(MEASURES)
CONFIDENCE_FILTER = "confidence > 0.25 AND NOT isnan(confidence)"
PLATE_DIAMETER = "CASE WHEN plate_diameter_cm <> 0 AND NOT isnan(plate_diameter_cm) THEN plate_diameter_cm ELSE 26 END"


def round_to_tenth(value: str) -> str:
    """Return SQL that rounds ``value`` to one decimal place based on its exact binary representation."""
    return f"printf('%.1f', {value})::DOUBLE"


def to_integer_tenths(value: str) -> str:
    """Return SQL that scales ``value`` by 10 and rounds to the nearest integer."""
    return f"round({value} * 10)::BIGINT"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a timestamp, yielding null unless ``text`` matches the format exactly."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def to_overlay_path(path: str) -> str:
    """Return SQL that maps a photo path to its overlay path."""
    return f"'data/annotated/annotated_' || string_split({path}, '/')[-1]"


def to_photo_path(path: str) -> str:
    """Return SQL that maps an overlay path to its photo path, and any other path to null."""
    return f"CASE WHEN starts_with({path}, 'data/annotated/annotated_') THEN 'data/images/' || {path}[26:] END"


def shoelace_area(coord_fn: str = "trunc") -> str:
    """Return SQL for the area of the ``polygon`` column, applying ``coord_fn`` to each coordinate."""
    next_vertex = "polygon[i % len(polygon) + 1]"
    term = f"{coord_fn}(v.x) * {coord_fn}({next_vertex}.y) - {coord_fn}(v.y) * {coord_fn}({next_vertex}.x)"
    return (
        f"coalesce(abs(list_sum(list_transform(polygon, lambda v, i: {term}))) / 2, 0)"
    )


def box(polygon: str) -> str:
    """Return SQL for a polygon's bounding box as the list [left, top, right, bottom]."""
    bounds = (
        f"list_{agg}([v.{axis} FOR v IN {polygon}])"
        for agg in ("min", "max")
        for axis in "xy"
    )
    return f"[{', '.join(bounds)}]"


def box_iou(a: str, b: str) -> str:
    """Return SQL for the intersection over union (IoU) of two bounding boxes."""
    width, height = (
        f"greatest(least({a}[{i + 2}], {b}[{i + 2}]) - greatest({a}[{i}], {b}[{i}]), 0)"
        for i in (1, 2)
    )
    areas = " + ".join(
        f"({bbox}[3] - {bbox}[1]) * ({bbox}[4] - {bbox}[2])" for bbox in (a, b)
    )
    return f"coalesce({width} * {height} / nullif({areas} - {width} * {height}, 0), 0)"


def join_catalogue(label: str) -> str:
    """Return a JOIN clause matching ``label`` to catalogue entry ``f``, falling back to the default entry."""
    in_catalogue = f"lower({label}) IN (SELECT food_key FROM food_catalogue)"
    return f"JOIN food_catalogue f ON f.food_key = CASE WHEN {in_catalogue} THEN lower({label}) ELSE 'default' END"


def nutrients(grams: str) -> dict[str, str]:
    """Return SQL expressions for the rounded nutrients, rounded score and ingredients of catalogue entry ``f``.

    Nutrient amounts are scaled to ``grams``.
    """
    amounts = {
        name: round_to_tenth(f"{grams} / 100 * coalesce(f.{per_100g}, 0)")
        for name, per_100g in PER_100G_COLUMNS.items()
    }
    score = round_to_tenth("coalesce(f.nutrition_density, 0)")
    return {
        **amounts,
        "nutrition_density": score,
        "ingredients": "coalesce(array_to_string(f.ingredients, ', '), '')",
    }


def select_list(columns: dict[str, str]) -> str:
    """Return a SELECT list from a mapping of aliases to expressions."""
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def coalesced_sums(*names: str) -> str:
    """Return a SELECT list that sums each column, coalescing null sums to 0."""
    return select_list({name: f"coalesce(sum({name}), 0)" for name in names})


def item_volumes(meal_log: str = "meal_log", kept: str = CONFIDENCE_FILTER) -> str:
    """Return a subquery that joins meals to all models' labelled detections and computes each item's ``volume``."""
    return f"""(
        SELECT *, {shoelace_area()} AS area_px, area_px * (({PLATE_DIAMETER} / 500) * ({PLATE_DIAMETER} / 500)) AS area_cm2,
               area_cm2 * 2 AS volume
        FROM {meal_log} JOIN detections USING (image_path) JOIN class_names USING (model_name, class_id)
        WHERE {kept})"""


def items(meal_log: str = "meal_log", kept: str = CONFIDENCE_FILTER) -> str:
    """Return a subquery for the result rows of all models, including ``confidence``."""
    return f"""(
        SELECT image_id, user_id, meal_time, {to_overlay_path("image_path")} AS image_path, food_item,
               {round_to_tenth("volume * f.density")} AS estimated_weight_g,
               {select_list(nutrients("volume * f.density"))},
               model_name, det_idx, v.image_path AS source_path, confidence
        FROM {item_volumes(meal_log, kept)} v {join_catalogue("food_item")})"""


HISTORY = f"""(
    SELECT *, {parse_timestamp("time_text")} AS meal_time, meal_time::DATE AS meal_date, lower(food_item) AS food_key
    FROM nutrition_history)"""

LABELLED_DETECTIONS = f"""(
    SELECT *, lower(food_item) AS food_key, {box("polygon")} AS box
    FROM detections JOIN class_names USING (model_name, class_id) WHERE NOT isnan(confidence))"""

VALID_CHANGES = f"""(
    SELECT DISTINCT * REPLACE (lower(food_key) AS food_key) FROM catalogue_changes
    WHERE changed_at IS NOT NULL AND food_key <> '' AND (
        change_kind = 'delete' AND lower(food_key) <> 'default'
        OR change_kind = 'upsert' AND density > 0 AND [
            n FOR n IN [density, {", ".join(PER_100G_COLUMNS.values())}, nutrition_density] IF n < 0 OR NOT isfinite(n)
        ] = []))"""
