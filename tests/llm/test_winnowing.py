"""Test winnowing against a naive sliding-window reference and verify its match guarantee."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mealspark.llm.winnowing import (
    GRAM_SIZE,
    WINDOW_SIZE,
    fingerprint,
    jaccard_similarity,
    matching_positions,
    rolling_hashes,
    winnow,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, generate_words


def to_code_points(text: str) -> np.ndarray:
    return np.array(list(map(ord, text)), np.uint32)


def reference_fingerprints(
    text: str, gram_size: int, window_size: int
) -> dict[str, list[int]]:
    hashes = rolling_hashes(to_code_points(text), gram_size).tolist()
    windows = (
        range(start, min(start + window_size, len(hashes)))
        for start in range(max(1, len(hashes) - window_size + 1))
    )
    positions = sorted(
        {min(reversed(indices), key=hashes.__getitem__) for indices in windows}
    )
    return {
        "hashes": [hashes[position] for position in positions],
        "positions": positions,
    }


def test_rolling_hash_depends_only_on_its_ngram():
    text = "".join(Random(0).choices("ab🥣", k=500))
    hashes = rolling_hashes(to_code_points(text), 5).tolist()
    ngrams = [text[start : start + 5] for start in range(len(hashes))]
    assert hashes == [
        rolling_hashes(to_code_points(ngram), 5)[0] for ngram in ngrams
    ] and len(set(hashes)) == len(set(ngrams))


@pytest.mark.parametrize(
    ("gram", "window"), [(1, 1), (3, 4), (5, 16), (GRAM_SIZE, WINDOW_SIZE)]
)
def test_selects_rightmost_minimum_hash_in_each_window(gram, window):
    rng = Random(gram)
    lengths = [gram, gram + window - 2, gram + window - 1, gram + window, 300, 40_000]
    texts = [
        "".join(rng.choices(alphabet, k=max(n, gram)))
        for alphabet in ("a", "ab", "aé昼🥣 ")
        for n in lengths
    ]
    assert winnow(pa.array(texts), gram, window).to_pylist() == [
        reference_fingerprints(text, gram, window) for text in texts
    ]


def test_always_locates_shared_passage_of_guaranteed_length(spark):
    rng, pairs = Random(0), []
    for _ in range(200):
        passage = " ".join(generate_words(rng, 40))[: GRAM_SIZE + WINDOW_SIZE - 1]
        paddings = (
            "".join(rng.choices(alphabet, k=200)) for alphabet in ("0123🥣", "ABCDE")
        )
        pairs.append(
            [
                padding[: rng.randrange(100)]
                + passage
                + padding[rng.randrange(100, 201) :]
                for padding in paddings
            ]
        )
    pairs_df = create_df(spark, "a string, b string", pairs)
    for a, b, matches in pairs_df.select(
        "a", "b", matching_positions(fingerprint("a"), fingerprint("b"))
    ).collect():
        assert matches and all(
            a[i : i + GRAM_SIZE] == b[j : j + GRAM_SIZE] for i, j in matches
        )


def test_handles_edge_case_texts(spark):
    fingerprint_col = fingerprint("text")
    rows = (
        documents(spark, EDGE_CASE_TEXTS)
        .select(
            fingerprint_col,
            jaccard_similarity(fingerprint_col, fingerprint_col),
            jaccard_similarity(fingerprint_col, fingerprint(F.lit("x"))),
        )
        .collect()
    )
    fingerprints, self_similarities, similarities_to_x = zip(*rows)
    assert (
        fingerprints[0] == fingerprints[1] == ([], [])
        and fingerprints[4] == fingerprints[5]
        and fingerprints[3].positions == [0]
    )
    assert set(self_similarities) == {1.0} and list(similarities_to_x) == [
        float(text == "x") for text in EDGE_CASE_TEXTS
    ]
    assert (
        fingerprints[-1].positions[-1]
        > len(EDGE_CASE_TEXTS[-1]) - GRAM_SIZE - WINDOW_SIZE
    )
