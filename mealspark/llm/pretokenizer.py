r"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied.

Splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each boundary depends only on a few neighbouring characters, so the search is vectorized over a block of texts.
"""

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from mealspark.llm.text_arrays import TextSegments, code_points, joined_bytes

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and numbers added after Unicode 16. Classified as _OTHER because the tokenizers library does not know them.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FFFF
"""


@cache
def _build_char_class_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    characters = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for pattern, character_class in (
        (r"\p{L}+", _LETTER),
        (r"\p{N}+", _NUMBER),
        (r"\p{White_Space}+", _WHITE),
    ):
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = character_class
    for first, _, last in (span.partition("-") for span in _NEWER_CHARACTERS.split()):
        table[int(first, 16) : int(last or first, 16) + 1] = _OTHER
    return table


def _word_starts(codepoints: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, with a final entry for the end of the input.

    ``is_boundary`` has the same shape and marks the positions that no word or lookahead may cross.
    """
    classes = _build_char_class_table()[codepoints]
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before a word. If it is a space, attach it to that word.
    is_whitespace = classes == _WHITE
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= precedes_word
    is_start[1:-1] &= ~(precedes_word & (codepoints[:-1] == ord(" ")))
    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[codepoints[matches + distance] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _reserved_spans(
    texts: pa.Array, offsets: np.ndarray, reserved_tokens: Collection[str]
) -> list[tuple[int, int]]:
    if not reserved_tokens:
        return []
    pattern = re.compile(
        "|".join(map(re.escape, sorted(reserved_tokens, key=len, reverse=True)))
    )
    return [
        (offset + match.start(), offset + match.end())
        for offset, text in zip(offsets.tolist(), texts.to_numpy(zero_copy_only=False))
        for match in pattern.finditer(text)
    ]


def pretokenize(texts: pa.Array, reserved_tokens: Collection[str] = ()) -> TextSegments:
    """Split texts into UTF-8 encoded words. Each occurrence of a reserved token becomes a single word."""
    codepoints, offsets = code_points(texts)
    spans = _reserved_spans(texts, offsets, reserved_tokens)
    is_boundary = np.zeros(len(codepoints) + 1, bool)
    is_boundary[offsets] = is_boundary[np.array(spans, np.int64)] = True
    is_start = _word_starts(codepoints, is_boundary)
    for start, stop in spans:
        is_start[start + 1 : stop] = False
    data, byte_offsets = joined_bytes(texts)
    is_start_byte = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    is_start_byte[is_start_byte.copy()] = is_start
    splits = np.flatnonzero(is_start_byte).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(splits) - 1, [None, pa.py_buffer(splits), data]
    ).dictionary_encode()
    return TextSegments(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(splits, byte_offsets),
    )
