"""Validate and simplify stored outlines, and estimate their area without double-counting overlaps."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mealspark.distributed.joins import skew_join
from mealspark.distributed.python_tasks import (
    map_batches,
    ship_package,
    repartition_if_small,
    estimate_task_count,
)
from mealspark.distributed.workspace import materialize
from mealspark.functions.geometry import pixel_area, polygon_area, vertex_count
from mealspark.functions.numbers import total
from mealspark.operators.detections import (
    CROWD_LIMIT,
    DETECTION_KEY,
    filter_confident,
    split_by_photo_skew,
)
from mealspark.operators.outline_arrays import (
    Outlines,
    compute_union_rectangles,
    is_self_intersecting,
    find_spanned_slabs,
    douglas_peucker_mask,
)
from mealspark.schemas import BOOLEAN, DOUBLE, LONG, POLYGON, STRING, record

# All bundles of a skewed photo share the same slab cuts, snapped to multiples of this many pixels.
_SKEWED_CUT_RESOLUTION = 1 / 16
_SIDES = ("top", "bottom", "left", "right")
_SPANS_SCHEMA = record(
    image_path=STRING, slab=LONG, height=DOUBLE, left=DOUBLE, right=DOUBLE
)


def audit_outlines(detections: DataFrame) -> DataFrame:
    """Return each outline's vertex count and area, and the ``fault`` that invalidates the area, if any."""
    ship_package(detections.sparkSession)

    @F.arrow_udf(BOOLEAN)
    def has_self_intersection(polygons: pa.Array) -> pa.Array:
        return pa.array(is_self_intersecting(Outlines.from_arrow(polygons)))

    polygon = F.col("polygon")
    fault = (
        F.when(F.col("n_vertices") < 3, "too_few")
        .when(has_self_intersection(polygon), "crossed")
        .when(F.col("area_px") == 0, "zero_area")
    )
    measured = detections.withColumns(
        {"n_vertices": vertex_count(polygon), "area_px": pixel_area(polygon)}
    )
    return measured.select(
        *DETECTION_KEY, "n_vertices", "area_px", fault.alias("fault")
    )


def simplify_outlines(
    detections: DataFrame,
    max_distance_px: float = 2.0,
    area_rtol: float = 0.02,
    area_atol_px: float = 50.0,
) -> DataFrame:
    """Return each outline's Douglas-Peucker simplification as ``simplified``, with vertex counts before and after.

    Every dropped vertex lies within ``max_distance_px`` of the result. The area, which determines the portion,
    changes by at most ``area_rtol`` (relative) or ``area_atol_px`` (absolute), whichever allows more.
    """
    ship_package(detections.sparkSession)

    @F.arrow_udf(POLYGON)
    def simplify(polygons: pa.Array) -> pa.Array:
        outlines = Outlines.from_arrow(polygons)
        keep_mask = douglas_peucker_mask(
            outlines, max_distance_px, area_rtol, area_atol_px
        )
        offsets = np.append(0, outlines.only(keep_mask).sizes.cumsum())
        return pa.ListArray.from_arrays(
            offsets, polygons.flatten().filter(keep_mask), mask=polygons.is_null()
        )

    return (
        repartition_if_small(detections)
        .withColumn("simplified", simplify("polygon"))
        .select(
            *DETECTION_KEY,
            vertex_count(F.col("polygon")).alias("n_before"),
            vertex_count(F.col("simplified")).alias("n_after"),
            "simplified",
        )
    )


def estimate_covered_area(
    detections: DataFrame, skew_threshold: int = CROWD_LIMIT
) -> DataFrame:
    """Return the summed area and estimated union area of one model's confident outlines for each photo.

    The union is measured along the midlines of horizontal slabs. A regular photo is processed in a single row.
    A skewed photo is split into bundles of up to ``skew_threshold`` outlines, whose unions are merged per slab.
    """
    ship_package(detections.sparkSession)
    regular, skewed = split_by_photo_skew(filter_confident(detections), skew_threshold)
    n_partitions = estimate_task_count(detections)

    def bundle_outlines(outlines: DataFrame) -> DataFrame:
        return (
            outlines.withColumn("bundle_no", F.floor(F.col("det_idx") / skew_threshold))
            .repartition(n_partitions, "image_path", "bundle_no")
            .groupBy("image_path", "bundle_no")
            .agg(
                F.count("*").cast("int").alias("n_outlines"),
                F.sum(polygon_area(F.col("polygon"))).alias("summed_px"),
                F.collect_list("polygon").alias("outlines"),
            )
            .drop("bundle_no")
        )

    areas = (
        bundle_outlines(regular)
        .withColumn("covered_px", _union_area("outlines"))
        .drop("outlines")
    )
    return (
        areas
        if skewed is None
        else areas.unionByName(_estimate_skewed_photo_area(bundle_outlines(skewed)))
    )


def _iter_unions(bundles: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    return (
        compute_union_rectangles(Outlines.from_arrow(bundle.values))
        for bundle in bundles
    )


@F.arrow_udf(DOUBLE)
def _union_area(bundles: pa.Array) -> pa.Array:
    return pa.array(
        [
            (bottom - top) @ (right - left)
            for top, bottom, left, right in _iter_unions(bundles)
        ],
        pa.float64(),
    )


@F.arrow_udf(record(**dict.fromkeys(_SIDES, ArrayType(DOUBLE))))
def _union_rectangles(bundles: pa.Array) -> pa.Array:
    return pa.array(
        _iter_unions(bundles), pa.struct(dict.fromkeys(_SIDES, pa.list_(pa.float64())))
    )


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each bundle's rectangles into the slabs shared by all bundles of the same photo."""
    for batch in batches:
        for image_path, union, shared_cuts in zip(
            batch["image_path"], batch["union"], batch["cuts"]
        ):
            top, bottom, left, right = (
                union[side].values.to_numpy() for side in _SIDES
            )
            cuts = shared_cuts.values.to_numpy()
            rect_idx, slab = find_spanned_slabs(top, bottom, cuts)
            columns = [
                pa.repeat(image_path, len(slab)),
                slab,
                np.diff(cuts)[slab],
                left[rect_idx],
                right[rect_idx],
            ]
            yield pa.record_batch(columns, names=_SPANS_SCHEMA.names)


def _estimate_skewed_photo_area(bundles: DataFrame) -> DataFrame:
    unions = materialize(
        bundles.withColumn("union", _union_rectangles("outlines")).drop("outlines"),
        "unions",
    )
    snapped_cut = F.rint(F.col("cut") / _SKEWED_CUT_RESOLUTION) * _SKEWED_CUT_RESOLUTION
    cuts = (
        unions.select(
            "image_path",
            F.explode(F.array_union("union.top", "union.bottom")).alias("cut"),
        )
        .groupBy("image_path")
        .agg(F.sort_array(F.collect_set(snapped_cut)).alias("cuts"))
    )
    slab_window = Window.partitionBy("image_path", "slab").orderBy("left")
    prev_max_right = F.max("right").over(
        slab_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    added_width = F.greatest(
        F.lit(0.0), F.col("right") - F.greatest("left", prev_max_right)
    )
    spans = map_batches(
        skew_join(unions, cuts, ["image_path"], "inner").repartition(
            estimate_task_count(unions)
        ),
        _spans,
        _SPANS_SCHEMA,
    )
    return (
        spans.select("image_path", (added_width * F.col("height")).alias("covered_px"))
        .unionByName(unions.drop("union"), allowMissingColumns=True)
        .groupBy("image_path")
        .agg(
            F.sum("n_outlines").cast("int").alias("n_outlines"),
            F.sum("summed_px").alias("summed_px"),
            total("covered_px").alias("covered_px"),
        )
    )
