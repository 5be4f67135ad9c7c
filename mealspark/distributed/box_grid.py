"""Spatial grid index for finding boxes with an IoU of at least 0.5 by equi-join instead of all-pairs comparison.

Two such boxes differ by at most a factor of two in width and in height, and each contains the other's
centre. Each box is therefore indexed in one cell, determined by its size buckets and its centre, and a lookup
only needs to probe a few nearby cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Widen the search range by this factor so that rounding at cell boundaries cannot drop a match.
_MARGIN = 1.01


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(size))


def _slot(coordinate: Column, size_bucket: Column) -> Column:
    return F.floor(coordinate / F.pow(2.0, size_bucket + 1))


def grid_cell(box: Column) -> Column:
    """Return the grid cell in which a box is indexed. The box must have a positive area."""
    fields = []
    for axis in "xy":
        low, high = box[f"{axis}_min"], box[f"{axis}_max"]
        size_bucket = _size_bucket(high - low)
        fields += [
            size_bucket.alias(f"{axis}_class"),
            _slot((low + high) / 2, size_bucket).alias(f"{axis}_slot"),
        ]
    return F.struct(*fields)


def explode_nearby_cells(df: DataFrame, box: Column, output_col: str) -> DataFrame:
    """Explode to one row per grid cell (``output_col``) that could hold a box with IoU >= 0.5 against ``box``."""
    fields = []
    for axis in "xy":
        low = box[f"{axis}_min"]
        high = box[f"{axis}_max"]
        size_bucket = F.col(f"{axis}_class")
        centre, size = (low + high) / 2, high - low
        radius = size / 2 * _MARGIN
        size_buckets = F.sequence(
            _size_bucket(size / 2 / _MARGIN), _size_bucket(size * 2 * _MARGIN)
        )
        slots = F.sequence(
            _slot(centre - radius, size_bucket), _slot(centre + radius, size_bucket)
        )
        df = df.withColumn(f"{axis}_class", F.explode(size_buckets)).withColumn(
            f"{axis}_slot", F.explode(slots)
        )
        fields += [f"{axis}_class", f"{axis}_slot"]
    return df.withColumn(output_col, F.struct(*fields)).drop(*fields)
