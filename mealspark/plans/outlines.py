"""Queries that validate, simplify and reconcile stored detection outlines."""

from pyspark.sql import DataFrame, SparkSession

from mealspark.constants import DEFAULT_MODEL
from mealspark.operators import consensus, outlines
from mealspark.operators.detections import of_model
from mealspark.operators.suppression import suppress_overlaps
from mealspark.plans import sql_parts as sql
from mealspark.sources.inputs import read_input, read_inputs


def audit_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored outline's area and its geometry validation error, if any."""
    return outlines.audit_outlines(read_input(spark, data_dir, "detections"))


OUTLINE_FAULTS_SQL = f"""
    WITH edges AS (
        SELECT outline, trunc(v.x) AS x0, trunc(v.y) AS y0, trunc(w.x) AS x1, trunc(w.y) AS y1,
               x1 - x0 AS dx, y1 - y0 AS dy
        FROM (SELECT (model_name, image_path, det_idx) AS outline, unnest(polygon) AS v,
                     unnest(polygon[2:] || polygon[:1]) AS w FROM detections)),
    crossed AS (
        SELECT outline FROM edges a JOIN edges b USING (outline)
        WHERE (a.dx * (b.y0 - a.y0) - a.dy * (b.x0 - a.x0)) * (a.dx * (b.y1 - a.y0) - a.dy * (b.x1 - a.x0)) < 0
          AND (b.dx * (a.y0 - b.y0) - b.dy * (a.x0 - b.x0)) * (b.dx * (a.y1 - b.y0) - b.dy * (a.x1 - b.x0)) < 0)
    SELECT model_name, image_path, det_idx, coalesce(len(polygon), 0)::INT AS n_vertices, {sql.shoelace_area()} AS area_px,
           CASE WHEN n_vertices < 3 THEN 'too_few'
                WHEN (model_name, image_path, det_idx) IN (SELECT outline FROM crossed) THEN 'crossed'
                WHEN area_px = 0 THEN 'zero_area' END AS fault
    FROM detections"""


def simplify_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each stored outline's vertex count while approximately preserving its shape and portion estimate."""
    return outlines.simplify_outlines(read_input(spark, data_dir, "detections"))


def approx_covered_area(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Estimate the union area of each photo's outlines alongside their summed area, which double-counts overlaps."""
    return outlines.estimate_covered_area(
        of_model(read_input(spark, data_dir, "detections"), model_name)
    )


def suppress_overlapping_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply non-maximum suppression to confident detections to avoid double-counting food items."""
    return suppress_overlaps(read_input(spark, data_dir, "detections"))


SUPPRESSION_SQL = f"""
    WITH RECURSIVE ranked AS (
        SELECT model_name, image_path, det_idx, {sql.box("polygon")} AS box,
               row_number() OVER (PARTITION BY model_name, image_path ORDER BY confidence DESC, det_idx) AS place
        FROM detections WHERE {sql.CONFIDENCE_FILTER}),
    contests AS MATERIALIZED (
        SELECT model_name, image_path, a.det_idx, a.place,
               coalesce(list(b.det_idx ORDER BY b.place) FILTER ({sql.box_iou("a.box", "b.box")} > 0.5), []) AS rivals
        FROM ranked a JOIN ranked b USING (model_name, image_path) GROUP BY ALL),
    walk AS (
        SELECT model_name, image_path, det_idx, place, NULL::INT AS suppressed_by, [det_idx] AS winners
        FROM contests WHERE place = 1
        UNION ALL
        SELECT model_name, image_path, c.det_idx, c.place, [r FOR r IN rivals IF r IN winners][1] AS stronger,
               CASE WHEN stronger IS NULL THEN list_append(winners, c.det_idx) ELSE winners END
        FROM walk JOIN contests c USING (model_name, image_path) WHERE c.place = walk.place + 1)
    SELECT model_name, image_path, det_idx, suppressed_by IS NULL AS kept, suppressed_by FROM walk"""


def consensus_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return food items detected by at least two models."""
    return consensus.build_consensus_detections(
        *read_inputs(spark, data_dir, "detections", "class_names")
    )


CONSENSUS_SQL = f"""
    WITH RECURSIVE found AS MATERIALIZED (
        SELECT *, {sql.shoelace_area()} AS area_px,
               row_number() OVER (ORDER BY confidence DESC, model_name, det_idx, image_path) AS node
        FROM {sql.LABELLED_DETECTIONS} WHERE {sql.CONFIDENCE_FILTER}),
    links AS MATERIALIZED (
        SELECT a.node, b.node AS other FROM found a JOIN found b USING (image_path, food_key)
        WHERE a.model_name <> b.model_name AND {sql.box_iou("a.box", "b.box")} >= 0.5),
    reach AS (FROM links UNION SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.other)
    SELECT image_path, arg_min(model_name, node) AS model_name, arg_min(det_idx, node) AS det_idx, food_key,
           count(*)::INT AS n_members, count(DISTINCT model_name)::INT AS n_models,
           avg(confidence) AS mean_confidence, avg(area_px) AS mean_area_px
    FROM found JOIN (SELECT node, min(other) AS leader FROM reach GROUP BY 1) USING (node)
    GROUP BY image_path, food_key, leader"""
