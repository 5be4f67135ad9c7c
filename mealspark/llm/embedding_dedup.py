"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying with exact cosine similarity.

Identical vectors are collapsed into one node, and each node is list-decoded to the filters that it passes. The members
of a filter are compared in two stages. The first shuffles only a 32-byte sketch per node and eliminates most of them.
The second shuffles the full vectors of the remaining candidates and compares them by matrix multiplication.

An oversized filter is split into blocks, and each pair of blocks forms a tile. A tile returns counts and a spanning
forest instead of pairs, and a pair is counted only in the first filter that it shares.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from mealspark.distributed.components import local_components
from mealspark.distributed.joins import skew_join
from mealspark.distributed.python_tasks import ship_package
from mealspark.distributed.workspace import (
    collect_bounded,
    materialize,
    materialize_with_cleanup,
)
from mealspark.llm.cap_filters import CapFilters, design_filters
from mealspark.llm.groups import compute_components, with_group_minimum
from mealspark.llm.text_arrays import as_lists, joined_bytes

_MAX_DIMENSIONS = 1024
_MATMUL_BATCH_ROWS = 256
_SKETCH_BITS = 256
# Standard deviations allowed above the expected Hamming distance between sketches. Misses under one pair in 10,000.
_SKETCH_MARGIN = 4


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    A pair at exactly ``min_cosine`` is found with probability ``recall``; closer pairs are more likely to be found.
    The number of filters grows with the table, to keep ``vectors_per_filter``. ``block_size`` bounds a task's memory.
    """

    min_cosine: float = 0.9
    recall: float = 0.99
    vectors_per_filter: int = 256
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
            )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _to_matrix_and_norms(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a float64 matrix and its row norms.

    Each row is scaled exactly by a power of two to avoid overflow and underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _compute_signatures(
    vectors: pa.ListArray, params_by_dim: dict[int, tuple[CapFilters, np.ndarray]]
) -> pa.Array:
    """Return each vector's sorted ``filters``, among those for its dimension, and its SimHash ``sketch``."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    matches = [np.empty((2, 0), np.int64)]
    sign_bits = np.zeros((len(vectors), _SKETCH_BITS), bool)
    for dimension, (cap_filters, hyperplanes) in params_by_dim.items():
        indices = np.flatnonzero(dimensions == dimension)
        for start in range(0, len(indices), _MATMUL_BATCH_ROWS):
            batch_idx = indices[start : start + _MATMUL_BATCH_ROWS]
            matrix, norms = _to_matrix_and_norms(vectors.take(batch_idx))
            rows, filters = cap_filters.decode(matrix / norms[:, None])
            matches.append(np.stack([batch_idx[rows], filters]))
            sign_bits[batch_idx] = matrix @ hyperplanes > 0
    rows, filters = np.concatenate(matches, axis=1)
    order = np.argsort(rows, kind="stable")
    filter_lists = as_lists(
        np.searchsorted(rows[order], np.arange(len(vectors) + 1)), filters[order]
    )
    sketches = pa.array(map(bytes, np.packbits(sign_bits, axis=1)), pa.binary())
    return pa.StructArray.from_arrays([filter_lists, sketches], ["filters", "sketch"])


def _filters_and_sketches(nodes: DataFrame, config: CosineSearch) -> DataFrame:
    def build_params(dimension: int, n: int) -> tuple[CapFilters, np.ndarray]:
        filters = design_filters(
            dimension,
            n,
            config.min_cosine,
            config.recall,
            config.vectors_per_filter,
            config.seed,
        )
        return filters, np.random.default_rng([config.seed, dimension]).normal(
            size=(dimension, _SKETCH_BITS)
        )

    sizes = nodes.groupBy("dimension").count().filter(F.col("count") > 1)
    params_by_dim = {
        row.dimension: build_params(*row)
        for row in collect_bounded(sizes, _MAX_DIMENSIONS, "different vector lengths")
    }

    @F.arrow_udf("struct<filters: array<long>, sketch: binary>")
    def signature_udf(vectors: pa.Array) -> pa.Array:
        return _compute_signatures(vectors, params_by_dim)

    return nodes.select(
        "node", "dimension", signature_udf("vector").alias("own")
    ).select("node", "dimension", "own.*")


def _group_by_tile(
    nodes: DataFrame, block_size: int, *columns: Column | str
) -> GroupedData:
    """Group each filter's members by tile. A tile is keyed by its blocks, ``low`` and ``high``, usually both 0."""
    members = nodes.select("*", F.posexplode("filters").alias("n_earlier", "filter"))
    block_counts = members.groupBy("dimension", "filter").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    oversized_filters = materialize(
        block_counts.filter(F.col("n_blocks") > 1), "crowded-filters"
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    tile_keys = ("dimension", "filter", "low", "high")
    return (
        skew_join(members, oversized_filters, ["dimension", "filter"])
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*tile_keys, "block", "node", *columns)
        .groupBy(*tile_keys)
    )


def _iter_similar_pairs(
    tile: pa.Table, matrix: np.ndarray, norms: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    """Yield each similar pair in a tile once, in batches of (left indices, right indices, boolean match matrix)."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    low_idx = np.flatnonzero(block == low)
    high_idx = np.flatnonzero(block == high)
    for start in range(0, len(low_idx), _MATMUL_BATCH_ROWS):
        left = low_idx[start : start + _MATMUL_BATCH_ROWS]
        right = high_idx[start:] if low[0] == high[0] else high_idx
        is_similar = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        if low[0] == high[0]:
            is_similar &= left[:, None] < right
        if (row_mask := is_similar.any(axis=1)).any():
            col_mask = is_similar.any(axis=0)
            yield left[row_mask], right[col_mask], is_similar[row_mask].compress(
                col_mask, axis=1
            )


def _prefilter_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the members whose sketch is close to another member's in Hamming distance.

    A random hyperplane separates two vectors with probability angle / pi.
    """
    mismatch_prob = np.arccos(min_cosine) / np.pi
    max_mismatch_rate = (
        mismatch_prob
        + _SKETCH_MARGIN * np.sqrt(mismatch_prob * (1 - mismatch_prob) / _SKETCH_BITS)
        + 1 / _SKETCH_BITS
    )
    bits = np.unpackbits(
        np.frombuffer(joined_bytes(tile["sketch"].combine_chunks())[0], np.uint8)
    )
    signs = bits.reshape(len(tile), -1).astype(np.float32) * 2 - 1
    is_candidate = np.zeros(len(tile), bool)
    for left, right, _ in _iter_similar_pairs(
        tile,
        signs,
        np.full(len(tile), _SKETCH_BITS**0.5, "f4"),
        1 - 2 * max_mismatch_rate,
    ):
        is_candidate[left] = is_candidate[right] = True
    return tile.select(["node", "filter"]).filter(is_candidate)


def _share_a_filter(left_lists: pa.ListArray, right_lists: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking which pairs of left and right filter lists intersect."""
    common = np.intersect1d(
        left_lists.flatten().to_numpy(), right_lists.flatten().to_numpy()
    )

    def build_incidence_matrix(filter_lists: pa.ListArray) -> np.ndarray:
        filters = filter_lists.flatten().to_numpy()
        rows = pc.list_parent_indices(filter_lists).to_numpy()
        is_common = np.isin(filters, common)
        matrix = np.zeros((len(filter_lists), len(common)), np.float32)
        matrix[rows[is_common], np.searchsorted(common, filters[is_common])] = 1
        return matrix

    return (
        build_incidence_matrix(left_lists) @ build_incidence_matrix(right_lists).T > 0
    )


def _find_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the linked row count and local component root of each node with links first seen in this tile."""
    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    earlier_filters = tile["earlier"].combine_chunks()
    indices = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    roots = indices
    for left, right, is_similar in _iter_similar_pairs(
        tile, *_to_matrix_and_norms(tile["vector"].combine_chunks()), min_cosine
    ):
        is_new_link = is_similar & ~_share_a_filter(
            earlier_filters.take(left), earlier_filters.take(right)
        )
        n_links[left] += is_new_link @ copies[right]
        n_links[right] += copies[left] @ is_new_link
        i, j = np.nonzero(is_new_link)
        roots = local_components(
            len(tile), np.append(indices, left[i]), np.append(roots, right[j])
        )
    return pa.table(
        {"node": node_ids, "other": node_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _find_links(nodes: DataFrame, config: CosineSearch) -> DataFrame:
    """Prefilter by sketch, verify the candidates, and return ``node``, ``other`` and ``n_links`` from all tiles."""

    def prefilter(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(tile, config.min_cosine)

    def verify(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, config.min_cosine)

    signatures = materialize(_filters_and_sketches(nodes, config), "sketches")
    prefiltered = _group_by_tile(signatures, config.block_size, "sketch").applyInArrow(
        prefilter, "node long, filter long"
    )
    filters = prefiltered.groupBy("node").agg(
        F.sort_array(F.collect_set("filter")).alias("filters")
    )
    candidates = nodes.join(materialize(filters, "promising-filters"), "node")
    earlier_filters = F.slice("filters", 1, F.col("n_earlier")).alias("earlier")
    tiles = _group_by_tile(
        candidates, config.block_size, "copies", "vector", earlier_filters
    )
    return tiles.applyInArrow(verify, "node long, other long, n_links long")


def _assign_components(df: DataFrame, config: CosineSearch) -> DataFrame:
    nodes = df.filter(_is_finite_nonzero(F.col("vector"))).groupBy("vector")
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = nodes.withColumns(
        {"node": F.monotonically_increasing_id(), "dimension": F.size("vector")}
    )
    nodes = materialize(nodes, "distinct-vectors")
    links = materialize(_find_links(nodes, config), "vector-links")
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_near"))
    results = with_group_minimum(
        nodes, compute_components(links), "first_id", "least_id"
    ).join(degrees, "node", "left")
    linked = results.withColumn(
        "n_links", F.coalesce("n_near", F.lit(0)) + F.col("copies") - 1
    ).filter("n_links > 0")
    component_id = F.coalesce("least_id", "vec_id")
    return skew_join(df, linked, ["vector"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def embedding_groups(
    embeddings: DataFrame, config: CosineSearch = CosineSearch()
) -> DataFrame:
    """Group near-duplicate (``vec_id``, ``embedding``) rows into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the minimum id in the component, and the row with that id is ``kept``. Pairs
    below the threshold are never linked, and identical vectors always are.

    A vector that is null, empty or zero, or contains a null or non-finite element, is never linked. Vectors of
    different lengths are not linked. Duplicate rows are linked to each other and get identical results. A row with a
    null id is linked like any other and is kept only if every id in its component is null. Empty input yields empty
    output; other columns are ignored.
    """
    ship_package(embeddings.sparkSession)
    df = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    return materialize_with_cleanup(
        df.sparkSession, lambda: _assign_components(df, config), "vector-groups"
    )
