"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a StructType with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Maps each item nutrient column to the catalogue column that holds its amount per 100 g.
PER_100G_COLUMNS = {
    "calories": "cal_100g",
    "protein_g": "protein",
    "fat_g": "fat",
    "carbs_g": "carbs",
    "sugars_g": "sugars",
    "cholesterol_mg": "cholesterol",
    "dietary_fiber_g": "dietary_fiber",
}
NUTRIENTS = tuple(PER_100G_COLUMNS)
MEASURES = ("estimated_weight_g", *NUTRIENTS, "nutrition_density")
CATALOGUE_NUMERIC_COLUMNS = ("density", *PER_100G_COLUMNS.values(), "nutrition_density")

_DISPLAY_FIELDS = {
    "food_item": STRING,
    **dict.fromkeys(MEASURES, DOUBLE),
    "ingredients": STRING,
}
_ENTRY_FIELDS = {
    "food_key": STRING,
    **dict.fromkeys(CATALOGUE_NUMERIC_COLUMNS, DOUBLE),
    "ingredients": ArrayType(STRING),
}
DISPLAY_COLUMNS = tuple(_DISPLAY_FIELDS)

POLYGON = ArrayType(record(x=DOUBLE, y=DOUBLE))

MEAL_LOG = record(
    image_id=STRING,
    user_id=STRING,
    meal_time=TIME,
    image_path=STRING,
    plate_diameter_cm=DOUBLE,
)
MEAL_LOG_LINES = record(file_name=STRING, line_no=LONG, line_text=STRING)
UPLOADS = record(
    upload_id=LONG,
    user_id=STRING,
    uploaded_at=TIME,
    file_name=STRING,
    content=BINARY,
    plate_diameter_cm=DOUBLE,
)
PHOTOS = record(image_path=STRING, modified_at=TIME, content=BINARY)
CAMERA_PHOTOS = record(
    image_path=STRING,
    content=BINARY,
    image_id=STRING,
    user_id=STRING,
    meal_time=TIME,
    plate_diameter_cm=DOUBLE,
)
OVERLAYS = record(
    model_name=STRING,
    image_path=STRING,
    annotated_path=STRING,
    width=INT,
    height=INT,
    n_drawn=INT,
    changed_pixels=LONG,
    content=BINARY,
)

CLASS_NAMES = record(
    model_name=STRING,
    class_id=LONG,
    food_item=STRING,
    key_red=INT,
    key_green=INT,
    key_blue=INT,
)
NETWORKS = record(
    model_name=STRING, labels=ArrayType(STRING), reach=INT, content=BINARY
)
DETECTIONS = record(
    model_name=STRING,
    image_path=STRING,
    det_idx=INT,
    class_id=LONG,
    confidence=DOUBLE,
    polygon=POLYGON,
)
MODEL_OUTPUTS = record(
    output_id=LONG,
    model_name=STRING,
    image_path=STRING,
    class_ids=ArrayType(LONG),
    confidences=ArrayType(DOUBLE),
    polygons=ArrayType(POLYGON),
)
HAND_LABELS = record(
    image_path=STRING,
    fold=STRING,
    regions=ArrayType(record(food_item=STRING, polygon=POLYGON)),
)

FOOD_CATALOGUE = record(**_ENTRY_FIELDS)
CATALOGUE_CHANGES = record(
    change_id=LONG, changed_at=TIME, change_kind=STRING, **_ENTRY_FIELDS
)
MERGED_CATALOGUE = record(**_ENTRY_FIELDS, change_id=LONG)

ITEM_PAYLOADS = record(
    payload_id=LONG, image_id=STRING, user_id=STRING, meal_time=TIME, ml_json=STRING
)
JSON_ITEM = record(**_DISPLAY_FIELDS, annotated_path=STRING)

ITEMS = record(
    image_id=STRING,
    user_id=STRING,
    meal_time=TIME,
    image_path=STRING,
    **_DISPLAY_FIELDS,
    model_name=STRING,
    det_idx=INT,
    source_path=STRING,
)
HISTORY = record(
    row_id=LONG,
    image_id=STRING,
    user_id=STRING,
    time_text=STRING,
    image_path=STRING,
    **_DISPLAY_FIELDS,
)
TYPED_HISTORY = record(
    row_id=LONG,
    image_id=STRING,
    user_id=STRING,
    meal_time=TIME,
    meal_date=DATE,
    image_path=STRING,
    **_DISPLAY_FIELDS,
)
