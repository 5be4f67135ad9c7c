"""NumPy and Arrow helpers for vectorized text processing inside a task, one block of rows at a time."""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mealspark.distributed.python_tasks import ship_package

# Keep blocks small: intermediate arrays are tens of times larger than the input text.
BLOCK_BYTES = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_900_000


class TextSegments(NamedTuple):
    """Dictionary-encoded words or lines. The segments of text i are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already configured.

    A task holds a full batch and its results in memory, and token ids or shingles are larger than the source text.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a text column block by block as an Arrow UDF. It must return one value per text."""
    prepare_session(SparkSession.active())

    def map_blocks(texts: pa.Array) -> pa.Array:
        # Arrow's allocator would otherwise retain memory freed by earlier batches and jobs.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_block_slices(texts, block_bytes)]
        )

    return F.arrow_udf(map_blocks, return_type)(sanitize_text(text))


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``block_bytes`` each. A text is never split across blocks."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    splits = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting, which is several times faster on hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def joined_bytes(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated bytes of all texts and the offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offset of each text."""
    codepoints = np.frombuffer(
        str(joined_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return codepoints, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@cache
def character_classes(*categories: tuple[str, ...]) -> np.ndarray:
    """Build a lookup table from code point to class id.

    The id is i + 1 for the first ``categories[i]`` containing a prefix of its Unicode category, or 0 if none does.
    """

    @cache
    def get_class_id(category: str) -> int:
        return next(
            (
                i + 1
                for i, prefixes in enumerate(categories)
                if category.startswith(prefixes)
            ),
            0,
        )

    return np.fromiter(
        map(
            get_class_id, map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        ),
        np.uint8,
    )


def _non_empty_segments(lists: pa.ListArray) -> TextSegments:
    segments = lists.flatten()
    non_empty = pc.binary_length(segments).to_numpy() > 0
    encoded = segments.dictionary_encode()
    return TextSegments(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        lengths_to_offsets(non_empty)[lists.offsets.to_numpy()],
    )


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return _non_empty_segments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts into non-empty lines."""
    return _non_empty_segments(pc.split_pattern(texts, "\n"))
