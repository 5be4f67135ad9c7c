"""Test spherical cap filters and the embedding similarity join against brute-force references."""

from itertools import product

import numpy as np
import pytest

from mealspark.llm.cap_filters import CapFilters, design_filters
from mealspark.llm.embedding_dedup import CosineSearch, embedding_groups
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_df, find_connected_components, with_clashing_columns


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, vectors: np.ndarray):
    return create_df(
        spark, "embeddings", enumerate(vectors.astype(np.float32).tolist())
    )


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(is_similar).tolist()
    )
    return [
        (i, int(is_similar[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


@pytest.mark.parametrize("n_blocks", [2, 3])
def test_list_decoding_returns_exactly_the_directions_above_threshold(n_blocks):
    rng = np.random.default_rng(n_blocks)
    codewords = rng.normal(size=(2, n_blocks, 12, 5)) / 6
    unit_vectors = normalize_vectors(rng.normal(size=(200, 12)))
    directions = [
        sum(block[:, index] for block, index in zip(code, indices))
        for code in codewords
        for indices in product(range(5), repeat=n_blocks)
    ]
    expected = np.nonzero(unit_vectors @ np.transpose(directions) >= 0.4)
    assert len(expected[0]) > 200 and np.array_equal(
        CapFilters(codewords, 0.4).decode(unit_vectors), expected
    )


@pytest.mark.parametrize("n_vectors", [10**4, 10**9])
def test_filters_per_vector_scale_sublinearly_and_maintain_recall(n_vectors):
    rng = np.random.default_rng(0)
    filters = design_filters(64, n_vectors, 0.9, 0.99, vectors_per_filter=256, seed=1)
    originals = normalize_vectors(rng.normal(size=(1000, 64)))
    original_hits, rotated_hits = (
        set(zip(*filters.decode(vectors)))
        for vectors in (originals, rotate_vectors(rng, originals, 0.9))
    )
    assert (
        len({row for row, _ in original_hits & rotated_hits}) > 970
        and len(original_hits) / 1000 < 10 * n_vectors**0.125
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.concatenate(
        [
            originals,
            3 * rotate_vectors(rng, originals[:1000], 0.901),
            rotate_vectors(rng, originals[1000:], 0.899),
        ]
    )
    linked_rows = (
        embedding_groups(embeddings(spark, vectors)).filter("n_links > 0").collect()
    )
    assert all(
        (row.n_links, row.component_id) == (1, row.vec_id % 2000)
        and row.component_id < 1000
        for row in linked_rows
    )
    assert len(linked_rows) > 0.97 * 2000


@pytest.mark.parametrize("block_size", [100, 2048])
def test_dense_cluster_and_chain_match_brute_force_across_block_sizes(
    spark, block_size
):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(400, 64)))
    cluster = rotate_vectors(rng, np.repeat(originals[:1], 300, axis=0), 0.99)
    angles = np.arange(9)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    vectors = rng.permutation(
        np.concatenate(
            [
                originals,
                cluster,
                cluster[:20],
                np.repeat(originals[1:2], 50, axis=0),
                chain,
            ]
        )
    )
    groups_df = embedding_groups(
        embeddings(spark, vectors), CosineSearch(block_size=block_size)
    )
    assert_rows_equal(groups_df, brute_force_groups(vectors))


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        (20, [1e200, 1e199]),
        (21, [1e-200, 0.0]),
        (21, [1e-200, 0.0]),
        (None, [2.0, 0.0]),
        (22, [-1.0, 0.0]),
    ]
    rows += [
        (23, [1.0, 0.0, 0.0]),
        (24, [1.0]),
        (25, [5.0]),
        *enumerate(invalid_vectors),
    ]
    embeddings_df = with_clashing_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows),
        "vector",
        "node",
        "kept",
    )
    expected = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    expected += [(23, 0, 23, True), (24, 1, 24, True), (25, 1, 24, False)]
    assert_rows_equal(
        embedding_groups(embeddings_df),
        expected + [(i, 0, i, True) for i in range(len(invalid_vectors))],
    )
