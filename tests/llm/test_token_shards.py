"""Test the keyed Feistel permutation and the byte-level contents of token shards."""

import os
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tokenizers

from mealspark.llm import token_shards
from mealspark.llm.bpe import DEFAULT_FILE, Tokenizer
from mealspark.llm.feistel import FeistelPermutation
from mealspark.llm.queries import training_shards
from mealspark.llm.token_shards import (
    read_layout,
    read_slots,
    read_token_shards,
    write_token_shards,
)
from tests.builders import read_sample_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)

SEPARATOR = 50256


def reference_token_sequences(
    texts: list[str | None], sequence_length: int
) -> np.ndarray:
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    token_ids = [
        token
        for text in texts
        for token in (*reference_tokenizer.encode(text or "").ids, SEPARATOR)
    ]
    return np.reshape(
        token_ids + [SEPARATOR] * (-len(token_ids) % sequence_length),
        (-1, sequence_length),
    )


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 2**16 + 1])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert np.array_equal(np.sort(slots), np.arange(size)) and np.array_equal(
        permutation.inverse(slots), np.arange(size)
    )
    with pytest.raises(ValueError, match="are permuted"):
        permutation.forward(np.array([size]))


def test_permutation_is_pseudorandom_depends_on_key_and_supports_large_domains():
    indices = np.arange(10_000)
    slots, other_slots = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots, np.roll(slots, 1), other_slots]) - np.eye(4)
        ).max()
        < 0.04
    )
    permutation = FeistelPermutation(10**15, "a")
    assert (
        np.array_equal(permutation.inverse(permutation.forward(indices)), indices)
        and permutation.forward(indices).max() > 0.99 * 10**15
    )


def test_shards_store_all_tokens_at_fixed_strides_and_reads_resume_from_any_slot(
    spark, tmp_path
):
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(Random(i), i)) for i in range(100)
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "slot", "tokens", "part")
    shard_dir = tmp_path / "día 1"
    options = {"sequence_length": 100, "sequences_per_shard": 800}
    layout = write_token_shards(
        docs_df, Tokenizer(spark), str(shard_dir), "key", **options
    )
    sequences = reference_token_sequences(texts, 100)
    sequences_by_slot = sequences[layout.order.inverse(np.arange(len(sequences)))]
    shards = read_shard_bytes(shard_dir)
    assert (
        layout == read_layout(spark, str(shard_dir))
        and len(shards) == layout.n_shards > 3
    )
    assert {len(shard) for shard in shards[:-1]} == {800 * 200} and b"".join(
        shards
    ) == sequences_by_slot.astype("<u2").tobytes()

    assert np.array_equal(
        np.concatenate(list(read_slots(shard_dir.as_uri(), layout, 795, 1700))),
        sequences_by_slot[795:1700],
    )
    remaining_rows = sorted(
        read_token_shards(spark, str(shard_dir), first_slot=2500).collect()
    )
    assert [row.slot for row in remaining_rows] == list(range(2500, len(sequences)))
    assert all(
        row.token_ids == sequences[row.sequence_no].tolist() for row in remaining_rows
    )


def test_interrupted_write_can_be_retried_but_completed_output_is_not_overwritten(
    spark, tmp_path, monkeypatch
):
    docs_df = documents(spark, ["one two three"] * 9)
    tokenizer = Tokenizer(spark)
    write_ranges = token_shards._write_ranges

    def write_shards() -> None:
        write_token_shards(
            docs_df,
            tokenizer,
            str(tmp_path),
            "key",
            sequence_length=4,
            sequences_per_shard=5,
            n_waves=2,
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            token_shards, "_write_ranges", lambda *args: write_ranges(*args) / 0
        )
        write_shards()
    with pytest.raises(FileNotFoundError, match="no finished shards"):
        read_token_shards(spark, str(tmp_path))
    write_shards()
    assert (
        b"".join(read_shard_bytes(tmp_path))
        == reference_token_sequences(["one two three"] * 9, 4).astype("<u2").tobytes()
    )
    with pytest.raises(FileExistsError):
        write_shards()


def test_sample_corpus_shards_match_reference_sequences(
    spark, small_data_dir, tmp_path
):
    rows = training_shards(spark, small_data_dir, str(tmp_path)).collect()
    sequences = reference_token_sequences(
        [row["text"] for row in read_sample_rows(small_data_dir, "documents")], 2048
    )
    shards = read_shard_bytes(tmp_path)
    assert (
        sorted(row.sequence_no for row in rows)
        == sorted(row.slot for row in rows)
        == list(range(len(sequences)))
    )
    assert (
        sum(row.n_tokens for row in rows) == read_layout(spark, str(tmp_path)).n_tokens
    )
    for row in rows:
        assert np.array_equal(
            np.frombuffer(shards[row.shard], "<u2", 2048, row.byte_offset),
            sequences[row.sequence_no],
        )
