"""Spherical-cap locality-sensitive filters built from random product codes.

A filter is a direction, and a unit vector passes it if their inner product is at least the cap height. Similar vectors
tend to pass the same filters. A code's directions are all concatenations of one random codeword per block of a
randomly rotated space, so list decoding finds the few that a vector passes without scanning the rest (Becker, Ducas,
Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with Applications to Lattice Sieving", 2016).
"""

import math
from dataclasses import dataclass

import numpy as np

# Each code is sized so that a uniformly random unit vector passes about this many of its filters.
_FILTERS_PER_CODE = 3
_MAX_WORDS_PER_BLOCK = 256
# Minimum dimensions per block. Shorter vectors are embedded in a larger space.
_MIN_BLOCK_WIDTH = 8
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class CapFilters:
    """A set of product codes. ``words[code, block]`` has one column per codeword, in input coordinates."""

    words: np.ndarray
    height: float

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (row index, filter id) pairs for which the unit vector passes the filter.

        A prefix of codewords is pruned unless the best codewords of the remaining blocks would bring its score up to
        the cap height, so every surviving prefix yields a filter.
        """
        n_codewords = self.words.shape[-1]
        matches = []
        for code_idx, code in enumerate(self.words):
            scores = unit_vectors @ code
            max_scores = scores.max(axis=2)
            rows = np.flatnonzero(max_scores.sum(axis=0) >= self.height)
            filters = np.full(len(rows), code_idx)
            prefix_scores = np.zeros(len(rows))
            for block, block_scores in enumerate(scores):
                extended = prefix_scores[:, None] + block_scores[rows]
                prefix, codeword = np.nonzero(
                    extended + max_scores[block + 1 :, rows].sum(axis=0)[:, None]
                    >= self.height
                )
                rows = rows[prefix]
                filters = filters[prefix] * n_codewords + codeword
                prefix_scores = extended[prefix, codeword]
            matches.append(np.stack([rows, filters]))
        rows, filters = np.concatenate(matches, axis=1)
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_height(cap_fraction: float, dimension: int) -> float:
    """Return the height of a cap that covers ``cap_fraction`` of the sphere."""
    angles = np.linspace(0, np.pi, 20_001)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimension - 2))
    return float(
        np.cos(np.interp(cap_fraction * cumulative_area[-1], cumulative_area, angles))
    )


def design_filters(
    dimension: int,
    n_vectors: int,
    min_cosine: float,
    recall: float,
    vectors_per_filter: int,
    seed: int,
) -> CapFilters:
    """Build filters that each match about ``vectors_per_filter`` of ``n_vectors`` uniformly distributed vectors.

    Codes are added until a fraction ``recall`` of random pairs at exactly ``min_cosine`` collide in some filter. Closer
    pairs are more likely to collide. The rotations are random, so this holds wherever on the sphere the data lies.
    """
    rng = np.random.default_rng(seed)
    cap_fraction = min(0.25, vectors_per_filter / n_vectors)
    n_blocks = max(
        2, math.ceil(math.log(_FILTERS_PER_CODE / cap_fraction, _MAX_WORDS_PER_BLOCK))
    )
    n_codewords = math.ceil((_FILTERS_PER_CODE / cap_fraction) ** (1 / n_blocks))
    block_width = max(_MIN_BLOCK_WIDTH, math.ceil(dimension / n_blocks))
    padded_dim = n_blocks * block_width
    height = _cap_height(cap_fraction, padded_dim)

    anchors, orthogonal = _l2_normalize(rng.normal(size=(2, _TRIAL_PAIRS, padded_dim)))
    orthogonal = _l2_normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    neighbours = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
    codes, collided = [], np.zeros(_TRIAL_PAIRS, bool)
    while collided.mean() < recall:
        rotation = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim))).Q.reshape(
            n_blocks, block_width, padded_dim
        )
        codewords = _l2_normalize(
            rng.normal(size=(n_blocks, n_codewords, block_width))
        ) / math.sqrt(n_blocks)
        codes.append((codewords @ rotation).transpose(0, 2, 1))
        matches = map(CapFilters(codes[-1][None], height).decode, (anchors, neighbours))
        collided[
            np.intersect1d(
                *(filters * _TRIAL_PAIRS + rows for rows, filters in matches)
            )
            % _TRIAL_PAIRS
        ] = True
    return CapFilters(np.stack(codes)[:, :, :dimension].copy(), height)
