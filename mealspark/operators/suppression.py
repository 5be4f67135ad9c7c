"""Non-maximum suppression (NMS) to avoid double-counting food items with overlapping detections."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealspark.constants import DUPLICATE_IOU_THRESHOLD
from mealspark.distributed.box_grid import explode_nearby_cells, grid_cell
from mealspark.distributed.python_tasks import core_count
from mealspark.distributed.workspace import materialize
from mealspark.functions.geometry import bounding_box, box_area, box_iou
from mealspark.operators.detections import (
    CROWD_LIMIT,
    filter_confident,
    split_by_photo_skew,
)

_PHOTO_KEY = ("model_name", "image_path")
_MAX_BROADCAST_PROBES = 10_000


def suppress_overlaps(
    detections: DataFrame, skew_threshold: int = CROWD_LIMIT
) -> DataFrame:
    """Mark each confident detection as ``kept``, or as ``suppressed_by`` the top-ranked kept one it overlaps.

    A regular photo is processed in a single row. A photo with more than ``skew_threshold`` outlines is processed
    iteratively across the cluster, with the same result.
    """
    regular, skewed = split_by_photo_skew(filter_confident(detections), skew_threshold)
    results = _suppress_with_arrays(_build_candidates(regular))
    if skewed is not None:
        results = results.unionByName(
            _suppress_iteratively(_build_candidates(skewed), skew_threshold)
        )
    is_kept = F.col("suppressed_by").isNull().alias("kept")
    return results.select(*_PHOTO_KEY, "candidate.det_idx", is_kept, "suppressed_by")


def _build_candidates(detections: DataFrame) -> DataFrame:
    """Pack each detection into a ``candidate`` struct that sorts by descending confidence, then ``det_idx``."""
    box = bounding_box(F.col("polygon")).alias("box")
    neg_confidence = (-F.col("confidence")).alias("doubt")
    return detections.select(
        *_PHOTO_KEY, F.struct(neg_confidence, "det_idx", box).alias("candidate")
    )


def _exceeds_overlap_threshold(a: Column, b: Column) -> Column:
    return box_iou(a["box"], b["box"]) > DUPLICATE_IOU_THRESHOLD


def _suppress_with_arrays(candidates: DataFrame) -> DataFrame:
    """Add ``suppressed_by`` by running greedy NMS over each photo's candidates in descending confidence order."""

    def append_if_unsuppressed(kept: Column, candidate: Column) -> Column:
        is_suppressed = F.exists(
            kept, lambda other: _exceeds_overlap_threshold(other, candidate)
        )
        return F.when(is_suppressed, kept).otherwise(F.array_append(kept, candidate))

    candidate = F.col("candidate")
    suppressors = F.filter(
        "kept",
        lambda other: (other["det_idx"] != candidate["det_idx"])
        & _exceeds_overlap_threshold(other, candidate),
    )
    return (
        candidates.groupBy(*_PHOTO_KEY)
        .agg(F.sort_array(F.collect_list("candidate")).alias("ranked"))
        .withColumn(
            "kept",
            F.aggregate("ranked", F.slice("ranked", 1, 0), append_if_unsuppressed),
        )
        .withColumn("candidate", F.explode("ranked"))
        .select(
            *_PHOTO_KEY,
            "candidate",
            F.get(suppressors, 0)["det_idx"].alias("suppressed_by"),
        )
    )


def _join_overlapping(
    indexed: DataFrame, query_boxes: DataFrame, how: str
) -> DataFrame:
    """Join candidates indexed by grid ``cell`` to query boxes (as ``seeker``) whose IoU exceeds the threshold."""
    aliased = query_boxes.select(
        F.struct(*_PHOTO_KEY).alias("photo"), F.col("candidate").alias("seeker")
    )
    probes = explode_nearby_cells(aliased, F.col("seeker.box"), "nearby").withColumn(
        "nearby", F.xxhash64("nearby")
    )
    same_cell = (F.struct(*_PHOTO_KEY) == F.col("photo")) & (
        F.xxhash64("cell") == F.col("nearby")
    )
    # Choose the join strategy by row count: Spark's size estimate ignores that each box explodes into ~30 probes.
    strategy = "broadcast" if query_boxes.count() <= _MAX_BROADCAST_PROBES else "merge"
    return indexed.join(
        probes.hint(strategy),
        same_cell & _exceeds_overlap_threshold(F.col("seeker"), F.col("candidate")),
        how,
    )


def _top_k_per_group(candidates: DataFrame, k: int, *group_keys: str) -> DataFrame:
    """Return the top ``k`` candidates per group.

    Spark applies a small rank limit before the shuffle, so no task has to hold an entire group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy("candidate"))
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select(*_PHOTO_KEY, "candidate")
    )


def _find_guaranteed_kept(
    pending: DataFrame, block_size: int, k_per_cell: int
) -> DataFrame:
    """Return each photo's top candidates that pass NMS, plus each cell's top ones with no higher-ranked overlap."""
    kept_by_photo = _suppress_with_arrays(
        _top_k_per_group(pending, block_size, *_PHOTO_KEY)
    ).filter(F.col("suppressed_by").isNull())
    top_per_cell = materialize(
        _top_k_per_group(pending, k_per_cell, *_PHOTO_KEY, "cell"), "cell-leaders"
    )
    outranked = _join_overlapping(pending, top_per_cell, "inner").filter(
        F.col("candidate") < F.col("seeker")
    )
    kept_by_cell = top_per_cell.subtract(
        outranked.select(*_PHOTO_KEY, "seeker").distinct()
    )
    return kept_by_photo.select(*_PHOTO_KEY, "candidate").union(kept_by_cell).distinct()


def _suppress_iteratively(candidates: DataFrame, block_size: int) -> DataFrame:
    """Add ``suppressed_by`` by repeatedly finding candidates guaranteed to be kept and removing their overlaps."""
    box = F.col("candidate.box")
    cell = F.when(box_area(box) > 0, grid_cell(box))
    indexed = materialize(
        candidates.repartition(core_count(candidates)).withColumn("cell", cell),
        "crowded-boxes",
    )
    pending = indexed.filter(F.col("cell").isNotNull())
    kept_dfs = [candidates.limit(0)]
    while not pending.isEmpty():
        # Early iterations prune dense clusters, so later ones can check more candidates per cell at the same cost.
        k_per_cell = min(4 ** (len(kept_dfs) - 1), block_size)
        kept_dfs.append(
            materialize(
                _find_guaranteed_kept(pending, block_size, k_per_cell), "kept-boxes"
            )
        )
        pending = materialize(
            _join_overlapping(pending, kept_dfs[-1], "left_anti"), "undecided-boxes"
        )
    suppressor = F.when(F.col("seeker") < F.col("candidate"), F.col("seeker"))
    return (
        _join_overlapping(indexed, reduce(DataFrame.union, kept_dfs), "left")
        .groupBy(*_PHOTO_KEY, "candidate")
        .agg(F.min(suppressor)["det_idx"].alias("suppressed_by"))
    )
