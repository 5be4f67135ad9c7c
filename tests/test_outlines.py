"""Tests for non-maximum suppression, consensus, simplification and covered area on typical and crowded photos."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from mealspark.operators.consensus import build_consensus_detections
from mealspark.operators.outlines import (
    audit_outlines,
    estimate_covered_area,
    simplify_outlines,
)
from mealspark.operators.suppression import suppress_overlaps
from mealspark.plans import outlines as queries
from mealspark.sources.inputs import read_input, read_inputs
from tests.builders import (
    CLASSES,
    add_file,
    make_polygon,
    make_rectangle,
    read_sample_rows,
    table,
)
from tests.comparison import assert_matches_sql
from tests.pixel_checks import points_in_polygon


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write random boxes with duplicates and confidence ties, a chain of overlapping boxes, and degenerate outlines."""
    rng, rows = random.Random(0), []
    for model in ("best_1", "best_2", "best_3"):
        boxes = [
            make_rectangle(*(rng.randint(low, 12) * 10 for low in (-6, -6, 3, 3)))
            for _ in range(70)
        ]
        for det_idx, polygon in enumerate(
            [*boxes, *[boxes[0]] * 20, None, [], make_rectangle(0, 0, 0, 50)]
        ):
            rows.append(
                (
                    model,
                    "heap",
                    det_idx,
                    rng.randrange(2),
                    rng.randint(2, 9) / 10,
                    polygon,
                )
            )
        rows.append((model, "lone", 0, 0, 0.5, make_rectangle(0, 0, 9, 9)))
    rows += [
        (
            f"best_{1 + i % 2 * 2}",
            "chain",
            i,
            0,
            0.99 - i / 100,
            make_rectangle(15 * i, 0, 100, 10),
        )
        for i in range(50)
    ]
    input_dir = tmp_path_factory.mktemp("crowded")
    add_file(input_dir, "detections", rows)
    add_file(input_dir, "class_names", CLASSES)
    return str(input_dir)


def make_detections(spark, polygons_by_photo: dict):
    rows = [
        ("best_1", str(path), det_idx, 0, 0.9, polygon)
        for path, polygons in polygons_by_photo.items()
        for det_idx, polygon in enumerate(polygons)
    ]
    return table(spark, "detections", rows)


def shoelace_area(points: np.ndarray) -> float:
    return (
        abs(
            sum(
                x0 * y1 - y0 * x1
                for (x0, y0), (x1, y1) in zip(points, np.roll(points, -1, axis=0))
            )
        )
        / 2
    )


def to_vertex_array(polygon) -> np.ndarray:
    return np.array([(vertex["x"], vertex["y"]) for vertex in polygon or []]).reshape(
        -1, 2
    )


@pytest.mark.parametrize("crowd_limit", [16, 512])
def test_single_row_and_iterative_suppression_match_sql(
    spark, crowded_dir, crowd_limit
):
    result_df = suppress_overlaps(
        read_input(spark, crowded_dir, "detections"), crowd_limit
    )
    assert_matches_sql(result_df, queries.SUPPRESSION_SQL, crowded_dir)


@pytest.mark.parametrize("crowd_limit", [16, 512])
def test_single_row_and_graph_consensus_match_sql(spark, crowded_dir, crowd_limit):
    consensus_df = build_consensus_detections(
        *read_inputs(spark, crowded_dir, "detections", "class_names"), crowd_limit
    )
    assert_matches_sql(consensus_df, queries.CONSENSUS_SQL, crowded_dir)


def test_audit_distinguishes_touching_and_collinear_edges_from_crossings(
    spark, tmp_path
):
    rng = random.Random(0)
    vertex_lists = (
        [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(i % 8)]
        for i in range(3000)
    )
    add_file(
        tmp_path,
        "detections",
        [
            ("m", "p", i, 0, 0.5, make_polygon(*points))
            for i, points in enumerate(vertex_lists)
        ],
    )
    audit_df = audit_outlines(read_input(spark, str(tmp_path), "detections"))
    assert_matches_sql(audit_df, queries.OUTLINE_FAULTS_SQL, str(tmp_path))


def assert_outline_within_tolerance(polygon, row) -> None:
    before = to_vertex_array(polygon)
    after = to_vertex_array(row.simplified)
    assert (row.n_before, row.n_after, row.simplified is None) == (
        len(before),
        len(after),
        polygon is None,
    )
    assert len(after) >= min(3, len(before))
    remaining = iter(before.tolist())
    assert all(point in remaining for point in after.tolist())
    assert abs(shoelace_area(after) - shoelace_area(before)) <= max(
        0.02 * shoelace_area(before), 50
    )
    edges = np.roll(after, -1, axis=0) - after
    offsets = before[:, None] - after
    projections = np.clip(
        (offsets * edges).sum(axis=2) / np.maximum((edges**2).sum(axis=1), 1e-12), 0, 1
    )
    assert (
        (np.linalg.norm(offsets - projections[..., None] * edges, axis=2) <= 2)
        .any(axis=1)
        .all()
    )


def test_simplification_preserves_shape_and_halves_vertex_count_of_large_outlines(
    spark, data_dir
):
    polygons = {
        tuple(row.values())[:3]: row["polygon"]
        for row in read_sample_rows(data_dir, "detections")
    }
    rows = queries.simplify_outlines(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(polygons)
    for row in rows:
        assert_outline_within_tolerance(polygons[row[:3]], row)
    large_outlines = [row for row in rows if row.n_before > 100]
    assert (
        0
        < sum(row.n_after for row in large_outlines)
        <= sum(row.n_before for row in large_outlines) / 2
    )


def test_simplification_handles_degenerate_and_thin_outlines(spark):
    polygons = [
        None,
        [],
        make_polygon((1, 1)),
        make_polygon((0, 0), (1, 0), (2, 0)),
        make_polygon(*[(5, 5)] * 9),
        make_polygon(*((x, x) for x in range(200))),
        make_rectangle(0, 0, 60_000, 1),
        make_polygon(*((x * 50, x % 2 * 1.9) for x in range(150)), (7450, -1), (0, -1)),
        make_polygon((0, 0), (100, 100), (100, 0), (0, 100)) * 3,
    ]
    for row in simplify_outlines(make_detections(spark, {"p": polygons})).collect():
        assert_outline_within_tolerance(polygons[row.det_idx], row)


@pytest.mark.parametrize("crowd_limit", [2, 512])
def test_covered_area_matches_known_union_areas(spark, crowd_limit):
    def make_circle(center_x: float) -> list[dict]:
        return make_polygon(
            *(
                (center_x + 200 * math.cos(a), 200 * math.sin(a))
                for a in np.linspace(0, math.tau, 600)
            )
        )

    cases = [
        ([None, [], make_polygon((0, 0), (50, 50))], 0),
        ([None, None, None], 0),
        (
            [make_rectangle(0, 0, 100, 100)] * 40 + [make_rectangle(50, 50, 100, 100)],
            17_500,
        ),
        ([make_polygon((0, 0), (60_000, 60_000), (60_000, 0), (0, 60_000))], 1.8e9),
        ([make_rectangle(0, 0, 300, 300) * 2], 0),
        (
            [
                make_rectangle(0, 0.2, 60_000, 0.3),
                make_rectangle(-100, -100, 100, 300),
                None,
            ],
            48_000,
        ),
        (
            [
                make_polygon(
                    (0, 0), (60_000, 0), (60_000, 1), (1, 1), (1, 5000), (0, 5000)
                )
            ],
            64_999,
        ),
        (
            [make_circle(0), make_circle(200), make_circle(200)],
            200**2 * (4 * math.pi / 3 + math.sqrt(3) / 2),
        ),
        ([make_rectangle(10 * i, 10 * i, 20, 20) for i in range(100)], 30_100),
    ]
    rows = estimate_covered_area(
        make_detections(spark, dict(enumerate(polygons for polygons, _ in cases))),
        crowd_limit,
    ).collect()
    assert len(rows) == len(cases)
    for row in rows:
        polygons, expected_area = cases[int(row.image_path)]
        assert (row.n_outlines, row.covered_px) == (
            len(polygons),
            pytest.approx(expected_area, rel=0.02),
        )


def test_covered_area_matches_high_resolution_raster(spark, data_dir):
    polygons_by_photo = defaultdict(list)
    for row in read_sample_rows(data_dir, "detections"):
        if row["model_name"] == "best_1" and (row["confidence"] or 0) > 0.25:
            polygons_by_photo[row["image_path"]].append(row["polygon"] or [])

    def compute_raster_area(polygons: list) -> float:
        """Estimate the union area by rasterising each polygon over its bounding box, excluding earlier polygons."""
        area = 0.0
        for index, polygon in enumerate(polygons):
            origin = to_vertex_array(polygon).min(axis=0)
            size = np.ptp(to_vertex_array(polygon), axis=0)
            x, y = (origin + size * (np.arange(150)[:, None] + 0.5) / 150).T
            previous_masks = [
                points_in_polygon(other, x, y[:, None]) for other in polygons[:index]
            ]
            area += (
                points_in_polygon(polygon, x, y[:, None])
                & ~np.any(previous_masks, axis=0)
            ).mean() * size.prod()
        return area

    rows = queries.approx_covered_area(spark, data_dir).collect()
    assert {row.image_path: row.n_outlines for row in rows} == {
        path: len(outlines) for path, outlines in polygons_by_photo.items()
    }
    for row in rows:
        polygons = [polygon for polygon in polygons_by_photo[row.image_path] if polygon]
        assert row.summed_px == pytest.approx(
            sum(shoelace_area(to_vertex_array(polygon)) for polygon in polygons)
        )
        assert row.covered_px == pytest.approx(
            compute_raster_area(polygons), rel=0.015, abs=100
        )
