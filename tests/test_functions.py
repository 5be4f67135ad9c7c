"""Tests for column expressions, checked against known values and plain Python equivalents."""

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mealspark.functions import geometry, item_json, numbers, paths, portions, times
from mealspark.schemas import DOUBLE, JSON_ITEM, LONG, POLYGON, STRING, TIME, record
from mealspark.sources.tables import create_local_df
from tests.builders import NAN, at, make_polygon, make_rectangle
from tests.odd_rows import DST_GAP_TIME

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, data_type, values) -> list:
    df = create_local_df(
        spark, ({"value": value} for value in values), record(value=data_type)
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def evaluate_round_tenth(spark, values) -> list:
    return evaluate(spark, lambda _: numbers.round_tenth("value"), DOUBLE, values)


def test_round_tenth_uses_exact_binary_value(spark):
    rng = random.Random(1)
    midpoints = [sign * (10 * i + 5) / 100 for i in range(10_000) for sign in (1, -1)]
    adjacent_floats = [
        math.nextafter(value, toward) for value in midpoints for toward in (0, math.inf)
    ]
    random_values = [rng.random() * 10 ** rng.randint(-5, 14) for _ in range(20_000)]
    values = midpoints + adjacent_floats + random_values
    assert evaluate_round_tenth(spark, values) == [round(value, 1) for value in values]


def test_round_tenth_preserves_null_nan_and_infinity(spark):
    null_result, nan_result, inf_result = evaluate_round_tenth(
        spark, [None, NAN, math.inf]
    )
    assert null_result is None and math.isnan(nan_result) and inf_result == math.inf


def test_format_metric_matches_python_formatting(spark):
    values = [12345.0, 999.95, 1234567.891, *((10 * i + 5) / 100 for i in range(2000))]
    assert evaluate(spark, numbers.format_metric, DOUBLE, [*values, None]) == [
        *(f"{v:.1f}" for v in values),
        None,
    ]
    assert evaluate(
        spark, lambda v: numbers.format_metric(v, True), DOUBLE, values
    ) == [f"{v:,.1f}" for v in values]


def test_greatest_common_divisor(spark):
    arrays = [
        [1],
        [7],
        [4, 2],
        [2, 1],
        [6, 10, 15],
        [36, 48],
        [49, 7 * 11],
        [10**12, 6 * 10**11],
        [999_983],
    ]
    assert evaluate(
        spark, numbers.greatest_common_divisor, ArrayType(LONG), arrays
    ) == [math.gcd(*n) for n in arrays]


@pytest.mark.parametrize(
    ("polygon", "area"),
    [
        (make_rectangle(0, 0, 100, 100), 10_000),
        (make_polygon((0, 0), (5, 0), (0, 3)), 7.5),
        (make_rectangle(0.9, 0.9, 9.2, 9.2), 100),
        (make_rectangle(-0.9, -0.9, 1.8, 1.8), 0),
        (make_polygon((0, 0), (20, 0), (20, 10), (10, 10), (10, 20), (0, 20)), 300),
        (make_polygon((0, 0), (10, 10), (10, 0), (0, 10)), 0),
        (make_rectangle(0, 0, 50_000, 50_000), 2_500_000_000),
        (make_polygon((1, 2), (3, 4)), 0),
        ([], 0),
        (None, 0),
    ],
)
def test_pixel_area(spark, polygon, area):
    assert evaluate(spark, geometry.pixel_area, POLYGON, [polygon]) == [area]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**5), 10**5), st.integers(-(10**5), 10**5)),
        min_size=3,
        max_size=30,
    )
)
def test_area_is_invariant_to_winding_start_vertex_and_translation(spark, points):
    variants = [
        points,
        points[::-1],
        points[2:] + points[:2],
        [(x + 37, y - 91) for x, y in points],
    ]
    polygons = [make_polygon(*variant) for variant in variants]
    areas = evaluate(
        spark,
        lambda p: F.array(geometry.pixel_area(p), geometry.polygon_area(p)),
        POLYGON,
        polygons,
    )
    assert len({area for pair in areas for area in pair}) == 1


def test_box_iou(spark):
    square = make_rectangle(0, 0, 10, 10)
    others = [
        square,
        make_rectangle(0, 0, 5, 10),
        make_rectangle(10, 0, 5, 5),
        make_rectangle(20, 20, 5, 5),
        make_rectangle(2, 2, 0, 5),
    ]
    pairs = [[square, other] for other in [*others, [], None]] + [[None, None]]

    def compute_iou(pair):
        return geometry.box_iou(
            geometry.bounding_box(pair[0]), geometry.bounding_box(pair[1])
        )

    assert evaluate(spark, compute_iou, ArrayType(POLYGON), pairs) == [
        1,
        0.5,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


def test_default_plate_replaces_only_null_nan_and_zero(spark):
    assert evaluate(
        spark, portions.default_plate, DOUBLE, [None, NAN, 0.0, -0.0, -5.0, 99.0]
    ) == [26] * 4 + [-5, 99]


@few_examples
@given(st.floats(1, 100))
def test_doubling_plate_diameter_quadruples_weight(spark, plate_cm):
    def compute_weight(diameter):
        return portions.portion_weight(F.lit(12_345.5), diameter, F.lit(0.7))

    baseline, doubled, negated = evaluate(
        spark, compute_weight, DOUBLE, [plate_cm, 2 * plate_cm, -plate_cm]
    )
    assert doubled == 4 * baseline and negated == baseline


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "None",
        "2025-04-31 08:15:00",
        "2025-4-30 08:15:00",
        "2025-04-30T08:15:00",
        " 2025-04-30 08:15:00",
        "",
        None,
    ]
    assert evaluate(spark, times.parse_time, STRING, [DST_GAP_TIME, *invalid]) == [
        at(DST_GAP_TIME)
    ] + [None] * len(invalid)


def test_timestamps_do_not_shift_in_dst_gap(spark):
    def derive_time_fields(ts):
        hour = times.hour_start(ts)
        return F.struct(
            times.format_timestamp(ts),
            paths.upload_id_prefix(ts),
            hour,
            times.seconds_between(hour, ts),
        )

    expected = (DST_GAP_TIME, "IMG_20250309_023000", at("2025-03-09 02:00:00"), 1800)
    assert evaluate(spark, derive_time_fields, TIME, [at(DST_GAP_TIME)]) == [expected]


def test_annotated_paths_map_back_to_image_dir(spark):
    def derive_paths(path):
        return F.array(
            paths.annotated_path(path), paths.original_path(paths.annotated_path(path))
        )

    assert evaluate(spark, derive_paths, STRING, ["a/b/é 1.png", None]) == [
        ["data/annotated/annotated_é 1.png", "data/images/é 1.png"],
        [None, None],
    ]


@few_examples
@given(
    st.text(),
    st.one_of(st.none(), st.integers(0, 10**9).map(lambda tenths: tenths / 10)),
)
def test_item_json_round_trip(spark, label, calories):
    item = dict.fromkeys(JSON_ITEM.names) | {"food_item": label, "calories": calories}

    def serialize_and_parse(value):
        text = F.concat(
            F.lit("["),
            item_json.serialize_item({name: value[name] for name in item}),
            F.lit("]"),
        )
        return F.struct(text, item_json.parse_items(text))

    [(text, [parsed])] = evaluate(spark, serialize_and_parse, JSON_ITEM, [item])
    assert list(json.loads(text)[0].items()) == list(item.items())
    assert parsed.asDict() == item
