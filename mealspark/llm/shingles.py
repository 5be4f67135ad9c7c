"""Word shingle sets and prefix filtering under pseudo-random global orderings.

If two sets meet the similarity threshold, their prefixes overlap under any global ordering of shingles. This module
uses extended prefixes: with k extra shingles each, they must share k more (Wang, Li and Feng, "Can We Beat the
Prefix Filtering?", 2012). This prunes candidate pairs that share only a common phrase or footer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from mealspark.llm import text_arrays

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Extend the prefix by one shingle per this many shingles in the set.
_SHINGLES_PER_EXTRA = 16


def _ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = word_hashes[: max(0, len(word_hashes) - ngram_size + 1)]
    for offset in range(1, ngram_size):
        hashes = hashes * _MULTIPLIER + word_hashes[offset : offset + len(hashes)]
    return hashes


def _hash_lists(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return text_arrays.as_lists(
        text_arrays.lengths_to_offsets([len(array) for array in arrays]), values
    )


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``percent`` or more.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size yields a single
    shingle of all its words, and a text without words yields none. Shingles are 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def reached_by(self, n_shared: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given overlap and sizes meet the threshold, using exact arithmetic."""
        return 100 * n_shared.cast("long") >= self.percent * (
            size + other_size - n_shared
        )

    def prefixes_agree(
        self, prefix: Column, other_prefix: Column, smaller_size: Column
    ) -> Column:
        """Return whether two prefixes under the same ordering have the minimum overlap required of similar sets."""
        min_overlap = F.least(
            1 + F.floor(smaller_size / _SHINGLES_PER_EXTRA),
            F.ceil(smaller_size * self.percent / 100),
        )
        return F.size(F.array_intersect(prefix, other_prefix)) >= min_overlap

    def summary(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's ``size``, 128-bit ``digest``, and ``prefix`` under the first ordering.

        If more than ``spare`` shingles of that prefix appear in no other set's prefix, the set has no matches.
        """
        return_type = (
            "struct<size: long, digest: binary, prefix: array<long>, spare: long>"
        )
        return text_arrays.map_texts(text, self._summaries, return_type)

    def details(self, text: Column | str, n_orderings: int) -> Column:
        """Return a struct of all ``shingles`` and one prefix per additional ordering: ``prefix_1``, ``prefix_2``, etc."""
        orderings = range(1, n_orderings + 1)
        names = ["shingles", *(f"prefix_{ordering}" for ordering in orderings)]

        def compute(texts: pa.Array) -> pa.Array:
            shingle_sets = list(self._sets(texts))
            prefixes = [
                [
                    self._prefix(
                        np.sort(text_arrays.mix64(shingles + np.uint64(ordering)))
                    )
                    for shingles in shingle_sets
                ]
                for ordering in orderings
            ]
            return pa.StructArray.from_arrays(
                [_hash_lists(arrays) for arrays in (shingle_sets, *prefixes)], names
            )

        return text_arrays.map_texts(
            text,
            compute,
            f"struct<{', '.join(f'{name}: array<long>' for name in names)}>",
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = text_arrays.split_words(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        shingle_hashes = _ngram_hashes(word_hashes, self.words)
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start >= self.words:
                yield text_arrays.sorted_distinct(
                    shingle_hashes[start : stop - self.words + 1]
                )
            else:
                yield _ngram_hashes(word_hashes[start:stop], stop - start)

    def _least_overlap(self, size: int) -> int:
        """Return the minimum overlap with any similar set, which is also a lower bound on that set's size."""
        return -(-size * self.percent // 100)

    def _prefix(self, sorted_shingles: np.ndarray) -> np.ndarray:
        size = len(sorted_shingles)
        return sorted_shingles[
            : size - self._least_overlap(size) + 1 + size // _SHINGLES_PER_EXTRA
        ]

    def _summaries(self, texts: pa.Array) -> pa.Array:
        shingle_sets = list(self._sets(texts))
        prefixes = [self._prefix(shingles) for shingles in shingle_sets]
        min_overlaps = [
            1 + self._least_overlap(len(shingles)) // _SHINGLES_PER_EXTRA
            for shingles in shingle_sets
        ]
        fields = {
            "size": pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "prefix": _hash_lists(prefixes),
            "spare": pa.array(
                [
                    len(prefix) - overlap
                    for prefix, overlap in zip(prefixes, min_overlaps)
                ],
                pa.int64(),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
