"""Byte-level BPE encoding and decoding of text columns.

No shuffle is needed. Each task finds the distinct words in a block of texts, encodes the uncached ones in a single
traversal of their trie, and assembles each text's token ids from the per-word ids.
"""

import json
import os
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mealspark.llm import text_arrays
from mealspark.llm.pretokenizer import pretokenize
from mealspark.llm.word_trie import TrieEncoder
from mealspark.sources import folders

DEFAULT_FILE = "byte_bpe_50k.json"

# Larger blocks benefit more from word deduplication.
BLOCK_BYTES = 2 * 2**20
# Each worker caches encoded words and resets the cache once the words and their ids exceed this size.
_MAX_CACHE_BYTES = 48 * 2**20


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible Latin-1 maps to itself; other bytes use code points from 256."""
    extra_code_points = count(256)
    return {
        (
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(extra_code_points)
        ): byte
        for byte in range(256)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, dropout or word marks"
        )


def _pack_token_ids(
    encoded: Iterable[tuple[bytes, list[int]]],
) -> tuple[pa.Array, pa.Array]:
    """Return two binary arrays: the words, and each word's token ids packed as 32-bit integers."""
    words, ids, offsets = [], array("i"), [0]
    for word, tokens in encoded:
        words.append(word)
        ids.fromlist(tokens)
        offsets.append(len(ids))
    buffers = [
        None,
        pa.py_buffer(np.array(offsets, np.int32) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.array(words, pa.binary()), pa.Array.from_buffers(
        pa.binary(), len(words), buffers
    )


def _find_word_indices(words: pa.Array, known_words: pa.Array) -> np.ndarray:
    """Return the index of each distinct word in ``known_words``, or -1 if it is absent.

    The hash table is built only on ``words``, the smaller side.
    """
    matches = pc.index_in(known_words, words)
    indices = np.full(len(words), -1)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices


class BytePairCodec:
    """Encodes and decodes Arrow arrays within one process. ``spec`` is the content of a tokenizer's JSON file."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        alphabet = _byte_alphabet()
        token_bytes = {
            token: token.translate(alphabet).encode("latin-1")
            for token in spec["model"]["vocab"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self.added_ids: dict[str, int] = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._ids = {
            token_bytes[token]: token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        self._merges = [
            (token_bytes[left], token_bytes[right]) for left, right in merges
        ]
        self.n_ids = max([*self._ids.values(), *self.added_ids.values()]) + 1
        self._words, self._word_ids = _pack_token_ids([])

    @cached_property
    def _encoder(self) -> TrieEncoder:
        return TrieEncoder(self._ids, self._merges)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        tokens = {token_id: token for token, token_id in self._ids.items()}
        tokens |= {
            token_id: token.encode() for token, token_id in self.added_ids.items()
        }
        return pa.array(
            [tokens.get(token_id, b"") for token_id in range(self.n_ids + 1)],
            pa.large_binary(),
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return the cache index of each distinct word."""
        if (
            not len(self._words)
            or self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES
        ):
            self._words, self._word_ids = _pack_token_ids(
                (token.encode(), [i]) for token, i in self.added_ids.items()
            )
        cache_idx = _find_word_indices(words, self._words)
        new_words = words.filter(cache_idx < 0)
        encoded_words, ids = _pack_token_ids(
            self._encoder.encode(new_words.to_numpy(zero_copy_only=False))
        )
        cache_idx[cache_idx < 0] = len(self._words) + _find_word_indices(
            new_words, encoded_words
        )
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, encoded_words]
        ), pa.concat_arrays([self._word_ids, ids])
        pa.default_memory_pool().release_unused()
        return cache_idx

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = pretokenize(texts, self.added_ids)
        cache_idx = self._learn(words.distinct)
        packed, word_offsets = text_arrays.joined_bytes(
            self._word_ids.take(cache_idx).take(words.codes)
        )
        ids = np.frombuffer(packed, np.int32)
        return text_arrays.as_lists(word_offsets[words.offsets] // ids.itemsize, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.values.fill_null(-1).to_numpy()
        texts = []
        for start, stop in pairwise(id_lists.offsets.to_pylist()):
            token_ids = ids[start:stop]
            tokens = self._token_bytes.take(
                np.where(
                    (token_ids >= 0) & (token_ids < self.n_ids), token_ids, self.n_ids
                )
            )
            texts.append(
                str(text_arrays.joined_bytes(tokens)[0], "utf-8", "replace").encode()
            )
        return pa.array(texts, pa.string())


class Tokenizer:
    """A byte-level BPE tokenizer for Spark columns.

    ``path`` is the local path or URI of a tokenizer's JSON file. It defaults to ``DEFAULT_FILE`` in the directory set
    by the TOKENIZER_DIR environment variable. The file's truncation, padding and post-processing are not applied.
    The vocabulary, whose size does not depend on the data, is broadcast.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        content = (
            folders.read_bytes(spark, path)
            if "://" in path
            else Path(path).read_bytes()
        )
        if content is None:
            raise FileNotFoundError(path)
        codec = BytePairCodec(json.loads(content))
        text_arrays.prepare_session(spark)
        self.n_ids = codec.n_ids
        self.added_ids = codec.added_ids
        self.codec = spark.sparkContext.broadcast(codec)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array.

        No special tokens are added, but any that appear literally in the text are encoded with their own ids.
        """
        codec = self.codec
        return text_arrays.map_texts(
            text, lambda texts: codec.value.encode(texts), "array<int>", BLOCK_BYTES
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's ``token_ids`` and the text ``decoded`` from them, encoding only once."""
        codec = self.codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = codec.value.encode(texts)
            return pa.StructArray.from_arrays(
                [token_ids, codec.value.decode(token_ids)], ["token_ids", "decoded"]
            )

        return text_arrays.map_texts(
            text,
            encode_and_decode,
            "struct<token_ids: array<int>, decoded: string>",
            BLOCK_BYTES,
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        A null list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        codec = self.codec

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        return F.arrow_udf(decode_ids, "string")(token_ids)
