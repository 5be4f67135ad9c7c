"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``gram_size`` code points is hashed. Each window of ``window_size`` consecutive hashes contributes its
minimum (the rightmost on ties) and that hash's position. Two texts that share a passage of ``gram_size + window_size - 1``
code points therefore share a hash within it, and passages shorter than ``gram_size`` are ignored.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mealspark.distributed.python_tasks import ship_package
from mealspark.llm import text_arrays

GRAM_SIZE = 12
WINDOW_SIZE = 37

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BITS = 48
_SENTINEL_HASH = 2**_HASH_BITS
# Separates texts and pads those shorter than one n-gram. Outside the valid Unicode range.
_PADDING_CODE_POINT = 0x110000
# Number of windows processed per chunk, regardless of text length.
_CHUNK_SIZE = 2**15


@cache
def _compute_base_powers(length: int) -> tuple[np.ndarray, ...]:
    """Compute the powers of the hash base and of its modular inverse, modulo 2 ** 64."""
    return tuple(
        np.cumprod(np.full(length, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


def rolling_hashes(code_points: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash each n-gram as a difference of polynomial prefix sums, normalised for position and then mixed."""
    powers, inverses = _compute_base_powers(1 << len(code_points).bit_length())
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[: len(code_points)], out=prefix_sums[1:])
    gram_sums = prefix_sums[gram_size:] - prefix_sums[:-gram_size]
    return (
        text_arrays.mix64(gram_sums * inverses[: len(gram_sums)]) >> (64 - _HASH_BITS)
    ).view(np.int64)


def _rightmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the rightmost minimum in each sliding window. Requires at most 2 ** 16 hashes."""
    # The low bits hold a descending index, so ties resolve to the rightmost hash.
    minima = hashes.clip(max=_SENTINEL_HASH - 1).view(np.uint64) << 16 | (
        0xFFFF - np.arange(len(hashes), dtype=np.uint64)
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return 0xFFFF - (minima & 0xFFFF).view(np.int64)


def _build_prefix_mask(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a mask that is true for ``counts[i]`` elements from ``starts[i]``. ``starts[-1]`` is the total length."""
    lengths = np.column_stack([counts, np.diff(starts) - counts]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), lengths)


def _select_fingerprints(
    code_points: np.ndarray,
    has_gram: np.ndarray,
    has_window: np.ndarray,
    gram_size: int,
    window_size: int,
) -> Iterator[np.ndarray]:
    """Yield a two-row array of the selected indices and their hashes for each chunk."""
    last_index = -1
    for chunk_start in range(
        0, len(code_points) - (gram_size + window_size - 2), _CHUNK_SIZE
    ):
        hashes = rolling_hashes(
            code_points[
                chunk_start : chunk_start + _CHUNK_SIZE + gram_size + window_size - 2
            ],
            gram_size,
        )
        hashes[~has_gram[chunk_start : chunk_start + len(hashes)]] = _SENTINEL_HASH
        indices = _rightmost_minima(hashes, window_size)
        indices = indices[has_window[chunk_start : chunk_start + len(indices)]]
        indices = indices[np.diff(indices, prepend=last_index - chunk_start) > 0]
        last_index = chunk_start + indices[-1] if len(indices) else last_index
        yield np.stack([chunk_start + indices, hashes[indices]])


def winnow(
    texts: pa.Array, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> pa.StructArray:
    """Fingerprint a block of texts, concatenating them with enough padding that no window spans two texts."""
    code_points, offsets = text_arrays.code_points(texts)
    lengths = np.diff(offsets)
    starts = text_arrays.lengths_to_offsets(lengths + gram_size + window_size)
    padded = np.full(starts[-1], _PADDING_CODE_POINT, np.uint32)
    padded[_build_prefix_mask(starts, lengths)] = code_points
    n_grams = np.maximum(lengths - gram_size + 1, lengths > 0)
    n_windows = np.maximum(n_grams - window_size + 1, lengths > 0)
    selected = _select_fingerprints(
        padded,
        _build_prefix_mask(starts, n_grams),
        _build_prefix_mask(starts, n_windows),
        gram_size,
        window_size,
    )
    indices, hashes = np.concatenate([np.empty((2, 0), np.int64), *selected], axis=1)
    list_offsets = np.searchsorted(indices, starts)
    positions = (indices - starts[text_arrays.parent_indices(list_offsets)]).astype(
        np.int32
    )
    fields = [
        text_arrays.as_lists(list_offsets, hashes),
        text_arrays.as_lists(list_offsets, positions),
    ]
    return pa.StructArray.from_arrays(fields, ["hashes", "positions"])


def fingerprint(
    text: Column | str, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Return a struct of the full text's selected ``hashes`` and zero-based code point ``positions``, without a shuffle.

    The result depends only on the text. A null or empty text has no hashes, a text shorter than one n-gram is hashed
    whole, and a text with fewer than ``window_size`` n-grams is treated as a single window.
    """
    if gram_size < 1 or not 1 <= window_size <= _CHUNK_SIZE:
        raise ValueError(
            f"A gram needs a code point, and a window from 1 to {_CHUNK_SIZE} grams"
        )
    return_type = "struct<hashes: array<long>, positions: array<int>>"
    return text_arrays.map_texts(
        text, lambda texts: winnow(texts, gram_size, window_size), return_type
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as comma-separated hashes in text order."""
    return F.array_join(fingerprint_col["hashes"].cast("array<string>"), ",")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size, union_size = (
        F.size(op(left["hashes"], right["hashes"]))
        for op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _find_first_matches(left: dict, right: dict) -> list[tuple[int, int]]:
    _, left_indices, right_indices = np.intersect1d(
        left["hashes"], right["hashes"], return_indices=True
    )
    return sorted(
        (left["positions"][i], right["positions"][j])
        for i, j in zip(left_indices, right_indices)
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return each shared hash's first occurrence in ``left`` (``position``) and ``right`` (``other_position``)."""

    def match_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return_type = pa.list_(
            pa.struct({"position": pa.int32(), "other_position": pa.int32()})
        )
        return pa.array(
            (
                _find_first_matches(a.as_py(), b.as_py())
                for a, b in zip(left_batch, right_batch)
            ),
            return_type,
        )

    ship_package(SparkSession.active())
    return F.arrow_udf(
        match_batch, "array<struct<position: int, other_position: int>>"
    )(left, right)
