"""Vectorised geometry on Arrow batches of outlines, for per-vertex operations that are awkward in Spark SQL."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Edges are subdivided until each segment's bounding box is at most _PIECE_AREA square pixels, up to _MAX_PIECES.
_PIECE_AREA = 100
_MAX_PIECES = 64
# Grid spacing for snapping slab cuts, as a fraction of the outline's mean thickness.
_CUT_RESOLUTION = 1 / 128
# Offset between scanlines. It exceeds any outline's width, so a single sort orders crossings by (slab, x).
_LINE_LENGTH = 2.0**21


@dataclass(frozen=True)
class Outlines:
    """A batch of outlines, stored as flattened coordinate arrays and a vertex count per outline."""

    x: np.ndarray
    y: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, polygons: pa.ListArray) -> "Outlines":
        """Build a batch from an Arrow array, treating null polygons as empty."""
        x, y = (axis.to_numpy() for axis in polygons.flatten().flatten())
        return cls(x, y, polygons.value_lengths().fill_null(0).to_numpy())

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the outline that each vertex belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def following(self) -> np.ndarray:
        """The index of each vertex's successor, wrapping around at the end of each outline."""
        next_idx = np.arange(1, len(self.x) + 1)
        sizes = self.sizes[self.sizes > 0]
        next_idx[sizes.cumsum() - 1] -= sizes
        return next_idx

    def per_outline(self, values: np.ndarray) -> np.ndarray:
        """Sum per-vertex values by outline."""
        return np.bincount(self.owner, values, len(self.sizes))

    def areas(self) -> np.ndarray:
        """Compute each outline's absolute area using the shoelace formula."""
        return (
            np.abs(
                self.per_outline(
                    self.x * self.y[self.following] - self.y * self.x[self.following]
                )
            )
            / 2
        )

    def only(self, mask: np.ndarray) -> "Outlines":
        """Return the same outlines with only the vertices selected by ``mask``."""
        return Outlines(
            self.x[mask],
            self.y[mask],
            np.bincount(self.owner[mask], minlength=len(self.sizes)),
        )


def is_self_intersecting(outlines: Outlines) -> np.ndarray:
    """Return whether each outline has two properly intersecting edges, after truncating coordinates to integers.

    Uses a left-to-right sweep, testing each edge only against later edges that start before it ends.
    """
    x = outlines.x.astype(np.int64)
    y = outlines.y.astype(np.int64)
    order = np.lexsort((np.minimum(x, x[outlines.following]), outlines.owner))
    x0 = x[order]
    y0 = y[order]
    x1 = x[outlines.following[order]]
    y1 = y[outlines.following[order]]
    owner = np.append(outlines.owner, -1)
    left = np.append(np.minimum(x0, x1), 0)
    right = np.maximum(x0, x1)

    def separates_endpoints(line: np.ndarray, edge: np.ndarray) -> np.ndarray:
        dx, dy = x1[line] - x0[line], y1[line] - y0[line]
        start_side = np.sign(dx * (y0[edge] - y0[line]) - dy * (x0[edge] - x0[line]))
        end_side = np.sign(dx * (y1[edge] - y0[line]) - dy * (x1[edge] - x0[line]))
        return start_side * end_side < 0

    intersects = np.zeros(len(outlines.sizes), bool)
    edge = other_edge = np.arange(len(x))
    while edge.size:
        other_edge = other_edge + 1
        is_candidate = (
            (owner[other_edge] == owner[edge])
            & (left[other_edge] < right[edge])
            & ~intersects[owner[edge]]
        )
        edge, other_edge = edge[is_candidate], other_edge[is_candidate]
        intersects[
            owner[
                edge[
                    separates_endpoints(edge, other_edge)
                    & separates_endpoints(other_edge, edge)
                ]
            ]
        ] = True
    return intersects


def _distance_to_chord(
    outlines: Outlines, chords: Outlines, chord_idx: np.ndarray
) -> np.ndarray:
    """Return the distance from each vertex to the edge of ``chords`` that replaces its section of the outline."""
    x = outlines.x - chords.x[chord_idx]
    y = outlines.y - chords.y[chord_idx]
    dx = (chords.x[chords.following] - chords.x)[chord_idx]
    dy = (chords.y[chords.following] - chords.y)[chord_idx]
    projection = np.clip(
        (x * dx + y * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1
    )
    return np.hypot(x - projection * dx, y - projection * dy)


def _argmax_per_group(distance: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Return the index of the maximum distance within each run of equal ``group`` values."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    group_max = np.repeat(
        np.maximum.reduceat(distance, starts), np.diff(starts, append=len(group))
    )
    return np.minimum.reduceat(
        np.where(distance == group_max, np.arange(len(group)), len(group)), starts
    )


def douglas_peucker_mask(
    outlines: Outlines, max_distance: float, area_rtol: float, area_atol: float
) -> np.ndarray:
    """Return a mask of the vertices kept by Douglas-Peucker simplification, subject to an area tolerance.

    Each outline starts with only its first vertex. Each iteration restores the farthest vertex from every chord
    that is out of distance tolerance. It also restores the outline's farthest vertex overall while the area is
    out of tolerance or fewer than three vertices are kept.
    """
    areas = outlines.areas()
    keep_mask = np.diff(outlines.owner, prepend=-1) > 0
    active_idx = np.arange(len(keep_mask))
    while active_idx.size:
        is_kept = keep_mask[active_idx]
        chords = outlines.only(is_kept)
        chord_idx = is_kept.cumsum() - 1
        distance = np.where(
            is_kept, -1, _distance_to_chord(outlines, chords, chord_idx)
        )
        too_coarse = (chords.sizes < 3) | (
            np.abs(chords.areas() - areas) >= np.maximum(area_rtol * areas, area_atol)
        )
        chord_argmax = _argmax_per_group(distance, chord_idx)
        outline_argmax = _argmax_per_group(distance, outlines.owner)
        restored_idx = np.append(
            chord_argmax[distance[chord_argmax] >= max_distance],
            outline_argmax[
                too_coarse[outlines.owner[outline_argmax]] & ~is_kept[outline_argmax]
            ],
        )
        keep_mask[active_idx[restored_idx]] = True
        is_active = np.isin(outlines.owner, outlines.owner[restored_idx])
        outlines = outlines.only(is_active)
        active_idx = active_idx[is_active]
    return keep_mask


def _compute_slab_cuts(outlines: Outlines) -> np.ndarray:
    """Return the sorted y-coordinates at which to cut outlines into horizontal slabs.

    The covered width changes linearly between vertices, so a slab's midline gives its exact area unless edges
    intersect inside it. Long edges are subdivided to keep that error small. Snapping to a power-of-two grid
    lets outlines of similar size share cuts.
    """
    rise = outlines.y[outlines.following] - outlines.y
    run = np.abs(outlines.x[outlines.following] - outlines.x)
    n_segments = (
        np.ceil(np.sqrt(run * np.abs(rise) / _PIECE_AREA))
        .clip(1, _MAX_PIECES)
        .astype(int)
    )
    edge, step = _expand_ranges(n_segments)
    thickness = 2 * outlines.areas() / np.maximum(outlines.per_outline(run), 1)
    grid_size = np.exp2(
        np.floor(np.log2(np.maximum(thickness * _CUT_RESOLUTION, 1e-6)))
    )[outlines.owner[edge]]
    return np.unique(
        np.rint((outlines.y[edge] + rise[edge] * step / n_segments[edge]) / grid_size)
        * grid_size
    )


def compute_union_rectangles(
    outlines: Outlines,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Approximate the union of the outlines as disjoint, slab-high rectangles: (tops, bottoms, lefts, rights)."""
    cuts = _compute_slab_cuts(outlines)
    x0 = outlines.x
    y0 = outlines.y
    x1 = outlines.x[outlines.following]
    y1 = outlines.y[outlines.following]
    edge, slab = find_spanned_slabs(np.minimum(y0, y1), np.maximum(y0, y1), cuts)
    slope = (x1 - x0) / np.where(y0 == y1, 1, y1 - y0)
    x = x0[edge] + ((cuts[slab] + cuts[slab + 1]) / 2 - y0[edge]) * slope[edge]
    scan_order = np.argsort(x + slab * _LINE_LENGTH)
    x = x[scan_order]
    slab = slab[scan_order]
    owner = outlines.owner[edge[scan_order]]

    # Even-odd rule: a scanline alternately enters and leaves an outline at each crossing.
    depth_delta = np.ones(len(x), int)
    depth_delta[
        owner.astype(np.min_scalar_type(len(outlines.sizes))).argsort(kind="stable")[
            1::2
        ]
    ] = -1
    depth = depth_delta.cumsum()
    is_start = (depth == 1) & (depth_delta == 1)
    is_end = depth == 0
    return (
        cuts[slab[is_start]],
        cuts[slab[is_start] + 1],
        x[is_start],
        np.maximum(x[is_start], x[is_end]),
    )


def find_spanned_slabs(
    top: np.ndarray, bottom: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs (i, slab) for which the slab's midline lies in ``[top[i], bottom[i])``."""
    start, stop = ((cuts[:-1] + cuts[1:]) / 2).searchsorted([top, bottom])
    interval_idx, offset = _expand_ranges(stop - start)
    return interval_idx, start[interval_idx] + offset


def _expand_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with ``0 <= j < counts[i]`` as two arrays."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return range_idx, np.arange(len(range_idx)) - (counts.cumsum() - counts)[range_idx]
