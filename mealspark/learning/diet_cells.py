"""A clustering index of similar diets, with two levels so that it scales to enough cells to keep each one small.

A few coarse centroids partition the diets into groups. The executors then cluster each group into a number of cells
proportional to its size. A search for a diet's nearest cells probes only the cells of its nearest groups.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.distributed.python_tasks import ship_package
from mealspark.schemas import BINARY, INT, record

# Foods are feature-hashed into this many dimensions, so each centroid takes 2 kB regardless of the number of labels.
_ROUTING_DIMENSIONS = 509
_SAMPLE_PER_CELL = 32
# The centroids are broadcast. At this limit they take 1 GB and support two billion users.
# Exceeding it raises an error rather than capping the cell count.
_MAX_CELLS = 2**19
# Number of nearest groups to probe when assigning a diet to a cell.
_ASSIGNMENT_GROUPS = 3

Diets = pa.Array | pa.ChunkedArray


def flatten_diets(diets: Diets) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Flatten diets into user index, food and weight arrays, with the weights L2-normalized per user."""
    diets = pa.chunked_array([diets]).combine_chunks()
    user_idx = np.repeat(np.arange(len(diets)), diets.value_lengths().to_numpy())
    foods, counts = diets.flatten().flatten()
    weights = counts.to_numpy().astype(float)
    return (
        user_idx,
        foods,
        weights / np.sqrt(np.bincount(user_idx, weights**2))[user_idx],
    )


def _routing_vectors(diets: Diets) -> np.ndarray:
    user_idx, foods, weights = flatten_diets(diets)
    flat_idx = user_idx * _ROUTING_DIMENSIONS + foods.to_numpy() % _ROUTING_DIMENSIONS
    return (
        np.bincount(flat_idx, weights, len(diets) * _ROUTING_DIMENSIONS)
        .reshape(len(diets), -1)
        .astype(np.float32)
    )


def _fit_centroids(sample: Diets, n_clusters: int, iterations: int = 6) -> np.ndarray:
    """Fit centroids to the sample using spherical k-means."""
    vectors = _routing_vectors(sample)
    centroids = vectors[:n_clusters].copy()
    for _ in range(iterations):
        np.add.at(centroids, (vectors @ centroids.T).argmax(axis=1), vectors)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


@dataclass(frozen=True)
class DietCells:
    """Group centroids and the cell centroids within each group. Cell IDs are consecutive, in group order."""

    groups: np.ndarray
    cells: list[np.ndarray]

    @property
    def group_of_cell(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.cells)), [len(centroids) for centroids in self.cells]
        )

    def group_ranks(self, diets: Diets) -> np.ndarray:
        """Rank the groups by distance from each diet, with 0 for the nearest."""
        return np.argsort(
            _routing_vectors(diets) @ -self.groups.T, axis=1, kind="stable"
        ).argsort(axis=1)

    def nearest(self, diets: Diets, n_groups: int, n_cells: int) -> np.ndarray:
        """Return each diet's ``n_cells`` nearest cells within its nearest groups, padded with -1."""
        vectors = _routing_vectors(diets)
        ranks = self.group_ranks(diets)
        best = np.full((len(diets), n_cells), -1, np.int32)
        distances = np.full((len(diets), n_cells), np.inf)
        cell_offset = 0
        for group, centroids in enumerate(self.cells):
            rows = np.flatnonzero(ranks[:, group] < max(n_groups, _ASSIGNMENT_GROUPS))
            cells = np.hstack(
                [
                    best[rows],
                    np.tile(cell_offset + np.arange(len(centroids)), (len(rows), 1)),
                ]
            )
            cell_dists = np.hstack([distances[rows], vectors[rows] @ -centroids.T])
            top_k = np.argsort(cell_dists, axis=1, kind="stable")[:, :n_cells]
            best[rows], distances[rows] = np.take_along_axis(
                cells, top_k, 1
            ), np.take_along_axis(cell_dists, top_k, 1)
            cell_offset += len(centroids)
        return best

    def homes(self, diets: Diets) -> np.ndarray:
        """Return the cell assigned to each diet."""
        return self.nearest(diets, _ASSIGNMENT_GROUPS, 1)[:, 0]


def fit_cells(diets: DataFrame, n_users: int, n_cells: int) -> DietCells:
    """Fit about ``n_cells`` cells to ``n_users`` rows of ``diet``, using a sample that grows with the cell count."""
    if n_cells > _MAX_CELLS:
        raise ValueError(
            f"{n_cells:,} cells are too many to broadcast; allow more users per cell"
        )
    ship_package(diets.sparkSession)
    hashed_diets = (
        diets.select("diet")
        .distinct()
        .withColumn("draw", F.pmod(F.xxhash64("diet"), F.lit(2**40)) / 2**40)
    )
    n_groups = math.ceil(math.sqrt(n_cells))
    coarse_sample = (
        hashed_diets.orderBy("draw").limit(n_groups * _SAMPLE_PER_CELL).toArrow()
    )
    group_centroids = _fit_centroids(coarse_sample["diet"], n_groups)

    @F.arrow_udf(INT)
    def assign_group(diet: pa.Array) -> pa.Array:
        return pa.array(
            (_routing_vectors(diet) @ group_centroids.T).argmax(axis=1), pa.int32()
        )

    def cluster_group(members: pa.Table) -> pa.Table:
        centroids = _fit_centroids(
            members.sort_by("draw")["diet"], math.ceil(len(members) / _SAMPLE_PER_CELL)
        )
        return pa.table(
            {"group": members["group"][:1], "centroids": [centroids.tobytes()]}
        )

    sample_fraction = max(
        n_cells * _SAMPLE_PER_CELL / n_users, coarse_sample["draw"][-1].as_py()
    )
    sample = hashed_diets.filter(F.col("draw") <= sample_fraction).withColumn(
        "group", assign_group("diet")
    )
    fitted = sorted(
        sample.groupBy("group")
        .applyInArrow(cluster_group, record(group=INT, centroids=BINARY))
        .collect()
    )
    cell_centroids = [
        np.frombuffer(row.centroids, np.float32).reshape(-1, _ROUTING_DIMENSIONS)
        for row in fitted
    ]
    return DietCells(group_centroids[[row.group for row in fitted]], cell_centroids)
