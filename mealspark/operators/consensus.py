"""Cluster matching detections from multiple models into consensus detections."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealspark.constants import DUPLICATE_IOU_THRESHOLD
from mealspark.distributed.box_grid import explode_nearby_cells, grid_cell
from mealspark.distributed.components import connected_components, local_components
from mealspark.distributed.joins import skew_join
from mealspark.distributed.ordering import add_row_numbers
from mealspark.distributed.python_tasks import core_count, map_batches
from mealspark.distributed.workspace import materialize
from mealspark.functions.geometry import bounding_box, box_area, box_iou, pixel_area
from mealspark.operators.detections import (
    CROWD_LIMIT,
    filter_confident,
    label_detections,
    split_by_photo_skew,
)
from mealspark.schemas import LONG, record

_PHOTO_FOOD_KEY = ("image_path", "food_key")


def build_consensus_detections(
    detections: DataFrame, class_names: DataFrame, crowd_limit: int = CROWD_LIMIT
) -> DataFrame:
    """Return one row per connected component of agreeing detections, keyed by its most confident member.

    Two detections agree if different models predict the same food and their box IoU meets the threshold. Regular
    photos are clustered with array functions; those with over ``crowd_limit`` detections use a distributed graph.
    """
    regular, skewed = split_by_photo_skew(filter_confident(detections), crowd_limit)
    clusters = _summarise_clusters(
        _cluster_with_arrays(_build_members(regular, class_names))
    )
    if skewed is None:
        return clusters
    return clusters.union(
        _summarise_clusters(
            _cluster_with_graph(_build_members(skewed, class_names), 2 * crowd_limit)
        )
    )


def _build_members(detections: DataFrame, class_names: DataFrame) -> DataFrame:
    polygon = F.col("polygon")
    member = F.struct(
        "model_name",
        "det_idx",
        "confidence",
        pixel_area(polygon).alias("area_px"),
        bounding_box(polygon).alias("box"),
    )
    return label_detections(detections, class_names).select(
        *_PHOTO_FOOD_KEY, member.alias("member")
    )


def _detections_agree(a: Column, b: Column) -> Column:
    return (a["model_name"] != b["model_name"]) & (
        box_iou(a["box"], b["box"]) >= DUPLICATE_IOU_THRESHOLD
    )


def _cluster_with_arrays(members: DataFrame) -> DataFrame:
    """Add the cluster ID ``group_no`` by merging each member with the clusters of earlier members it agrees with."""

    def add_member(cluster_ids: Column, member: Column) -> Column:
        new_id = F.size(cluster_ids)
        matching_ids = F.filter(
            cluster_ids,
            lambda _, index: _detections_agree(F.get("members", index), member),
        )

        def merge_cluster(acc: Column, old_id: Column) -> Column:
            return F.transform(
                acc,
                lambda cluster_id: F.when(cluster_id == old_id, new_id).otherwise(
                    cluster_id
                ),
            )

        return F.aggregate(
            F.array_distinct(matching_ids),
            F.array_append(cluster_ids, new_id),
            merge_cluster,
        )

    cluster_ids = F.aggregate("members", F.array().cast("array<int>"), add_member)
    return (
        members.groupBy(*_PHOTO_FOOD_KEY)
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .filter(F.size("members") > 1)
        .select(
            *_PHOTO_FOOD_KEY,
            F.inline(F.arrays_zip("members", cluster_ids)).alias("member", "group_no")
        )
    )


def _cluster_with_graph(members: DataFrame, block_size: int) -> DataFrame:
    """Add the cluster ID ``group_no`` to members that agree with another, using distributed connected components.

    Identical boxes from one model are deduplicated into a single node. Nodes are sorted by grid cell and split
    into blocks, and only blocks in nearby cells are compared. Each comparison emits only spanning edges, so the
    edge count stays close to the box count even when many boxes overlap.
    """
    node_key = [*_PHOTO_FOOD_KEY, "model_name", "box"]
    box = F.col("box")
    valid_members = materialize(
        members.select("*", "member.model_name", "member.box"), "members"
    ).filter(box_area(box) > 0)
    indexed_boxes = (
        valid_members.select(*node_key).distinct().withColumn("cell", grid_cell(box))
    )
    nodes = add_row_numbers(
        indexed_boxes, [*_PHOTO_FOOD_KEY, "cell", "box", "model_name"], "node"
    )
    nodes = nodes.withColumn(
        "block", F.struct(*_PHOTO_FOOD_KEY, F.floor(F.col("node") / block_size))
    )
    cell_key = [*_PHOTO_FOOD_KEY, "cell"]
    nearby_cells = explode_nearby_cells(
        nodes.repartition(core_count(nodes)), box, "cell"
    )
    blocks = nodes.groupBy("block").agg(
        F.collect_list(F.struct("node", "model_name", "box.*")).alias("boxes")
    )
    block_pairs = (
        nodes.select(*cell_key, "block")
        .distinct()
        .join(
            nearby_cells.select(*cell_key, F.col("block").alias("other_block"))
            .distinct()
            .hint("merge"),
            cell_key,
        )
        .filter(F.col("block") <= F.col("other_block"))
        .select("block", "other_block")
        .distinct()
        .join(blocks, "block")
        .join(blocks.toDF("other_block", "other_boxes"), "other_block")
        .repartition(core_count(nodes))
    )
    edges = map_batches(
        block_pairs.select("boxes", "other_boxes"),
        _build_spanning_edges,
        record(node=LONG, other=LONG),
    )
    node_clusters = nodes.join(connected_components(edges), "node").select(
        *node_key, F.col("component").alias("group_no")
    )
    return skew_join(valid_members, node_clusters, node_key, "inner")


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, yield an edge from every node to the representative of its local component."""
    for boxes, other_boxes in (
        pair for batch in batches for pair in zip(*batch.columns)
    ):
        node_ids, model_names, *coords = pa.concat_arrays(
            [boxes.values, other_boxes.values]
        ).flatten()
        model_ids = model_names.dictionary_encode().indices.to_numpy()
        x_min, y_min, x_max, y_max = (coord.to_numpy() for coord in coords)
        a = np.s_[: len(boxes), None]
        b = np.s_[len(boxes) :]
        width = np.minimum(x_max[a], x_max[b]) - np.maximum(x_min[a], x_min[b])
        height = np.minimum(y_max[a], y_max[b]) - np.maximum(y_min[a], y_min[b])
        overlap = width.clip(0) * height.clip(0)
        area = (x_max - x_min) * (y_max - y_min)
        is_match = (
            overlap / (area[a] + area[b] - overlap) >= DUPLICATE_IOU_THRESHOLD
        ) & (model_ids[a] != model_ids[b])
        src, dst = np.nonzero(is_match)
        representatives = local_components(len(node_ids), src, dst + len(boxes))
        yield pa.record_batch(
            {"node": node_ids, "other": node_ids.take(representatives)}
        )


def _summarise_clusters(clustered_members: DataFrame) -> DataFrame:
    most_confident = F.min(
        F.struct(-F.col("member.confidence"), "member.model_name", "member.det_idx")
    )
    return (
        clustered_members.groupBy(*_PHOTO_FOOD_KEY, "group_no")
        .agg(
            most_confident.alias("leader"),
            F.count("*").cast("int").alias("n_members"),
            F.size(F.collect_set("member.model_name")).alias("n_models"),
            F.avg("member.confidence").alias("mean_confidence"),
            F.avg("member.area_px").alias("mean_area_px"),
        )
        .filter(F.col("n_members") > 1)
        .select(
            "image_path",
            "leader.model_name",
            "leader.det_idx",
            "food_key",
            "n_members",
            "n_models",
            "mean_confidence",
            "mean_area_px",
        )
    )
