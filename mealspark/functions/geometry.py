"""Areas, bounding boxes and overlaps of polygons, which are arrays of (x, y) in frame pixels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shoelace_area(polygon: Column, numeric_type: str) -> Column:
    """Compute the absolute area after casting every coordinate to ``numeric_type``."""

    def cross_product(a: Column, b: Column) -> Column:
        ax, ay, bx, by = (
            vertex[axis].cast(numeric_type) for vertex in (a, b) for axis in "xy"
        )
        return ax * by - ay * bx

    n_vertices = F.array_size(polygon)
    terms = F.zip_with(
        polygon,
        F.concat(F.slice(polygon, 2, n_vertices), F.slice(polygon, 1, 1)),
        cross_product,
    )
    twice_signed_area = F.aggregate(
        terms, F.lit(0).cast(numeric_type), lambda acc, term: acc + term
    )
    return F.when(n_vertices >= 3, F.abs(twice_signed_area) / 2).otherwise(0.0)


def vertex_count(polygon: Column) -> Column:
    """Return the number of vertices, or 0 for a null polygon."""
    return F.coalesce(F.array_size(polygon), F.lit(0))


def truncate_polygon(polygon: Column) -> Column:
    """Truncate every coordinate toward zero to an integer pixel."""
    return polygon.cast("array<struct<x: long, y: long>>")


def polygon_area(polygon: Column) -> Column:
    """Compute the absolute shoelace area without truncating coordinates; 0 for null or fewer than three vertices."""
    return _shoelace_area(polygon, "double")


def pixel_area(polygon: Column) -> Column:
    """Compute the area of the truncated polygon in exact arithmetic. Used for portion estimates."""
    return _shoelace_area(polygon, "long")


def bounding_box(polygon: Column) -> Column:
    """Return a struct of ``x_min``, ``y_min``, ``x_max`` and ``y_max``, all null if there are no vertices."""
    xs, ys = polygon["x"], polygon["y"]
    return F.struct(
        F.array_min(xs).alias("x_min"),
        F.array_min(ys).alias("y_min"),
        F.array_max(xs).alias("x_max"),
        F.array_max(ys).alias("y_max"),
    )


def box_area(box: Column) -> Column:
    """Compute the area of a bounding box."""
    return (box["x_max"] - box["x_min"]) * (box["y_max"] - box["y_min"])


def box_iou(a: Column, b: Column) -> Column:
    """Compute the intersection over union of two bounding boxes; 0 if either is null or has zero area."""
    width = F.least(a["x_max"], b["x_max"]) - F.greatest(a["x_min"], b["x_min"])
    height = F.least(a["y_max"], b["y_max"]) - F.greatest(a["y_min"], b["y_min"])
    intersection = width * height
    iou = F.when(
        (width > 0) & (height > 0),
        F.try_divide(intersection, box_area(a) + box_area(b) - intersection),
    )
    return F.coalesce(iou, F.lit(0.0))
