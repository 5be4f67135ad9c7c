"""Test BPE against the tokenizers library and a naive pairwise-merge reference implementation."""

import json
import os
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from mealspark.llm.bpe import DEFAULT_FILE, BytePairCodec, Tokenizer
from mealspark.llm.pretokenizer import pretokenize
from mealspark.llm.queries import bpe_round_trip
from mealspark.llm.word_trie import TrieEncoder
from tests.builders import read_sample_rows
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, get_physical_plan

FRAGMENTS = [
    *"'''   \n\t\rstdmSaé1²!-\xa0\u2003\x85\x1c昼🥣",
    "re",
    "ve",
    "ll",
    " the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="module")
def library(vocabulary) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def codec(vocabulary) -> BytePairCodec:
    return BytePairCodec(json.loads(vocabulary.read_bytes()))


def reference_bpe_encode(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(10))
def test_trie_encoder_matches_reference_for_all_short_words(seed):
    rng = Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 6:
            merges.append((left, right))
            tokens.append(left + right)
    id_to_token = [bytes([byte]) for byte in range(256)] + tokens[2:]
    words = [bytes(word) for n in range(1, 10) for word in product(b"ab", repeat=n)]
    rng.shuffle(words)
    encoded = TrieEncoder(
        {token: i for i, token in enumerate(id_to_token)}, merges
    ).encode(words)
    expected = {word: reference_bpe_encode(word, merges) for word in words}
    assert {word: [id_to_token[i] for i in ids] for word, ids in encoded} == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encode_matches_library_and_round_trips(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(encoded).to_pylist() == texts


def test_pretokenizer_character_classes_match_library(library):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{c}\n1{c}\n!{c}\n" for c in characters[i : i + 64])
        for i in range(0, len(characters), 64)
    ]
    n_words = [
        stop - start for start, stop in pairwise(pretokenize(pa.array(texts)).offsets)
    ]
    assert n_words == [
        len(library.pre_tokenizer.pre_tokenize_str(text)) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_library(codec, library, ids):
    decoded = codec.decode(pa.array([[7], ids], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_column_encode_and_decode_handle_edge_cases(spark, library):
    tokenizer = Tokenizer(spark)
    encoded_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "text", tokenizer.encode("text")
    )
    expected = [
        (library.encode(text or "").ids, text or "") for text in EDGE_CASE_TEXTS
    ]
    assert encoded_df.select("text", tokenizer.decode("text")).collect() == expected
    ids_df = create_df(
        spark, "ids array<long>", [(None,), ([],), ([64, None, -5, 2**40, 65],)]
    )
    assert_rows_equal(ids_df.select(tokenizer.decode("ids")), [("",), ("",), ("ab",)])


def test_sample_corpus_round_trips_without_shuffle(spark, data_dir, library):
    expected = []
    for row in read_sample_rows(data_dir, "documents"):
        ids = library.encode(row["text"]).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = bpe_round_trip(spark, data_dir)
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_rejects_non_byte_level_tokenizer(spark, vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spark, str(vocabulary.with_name("word_bpe_49k.json")))
