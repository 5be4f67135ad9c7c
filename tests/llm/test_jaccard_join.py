"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest

from mealspark.llm import jaccard_join
from mealspark.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from mealspark.llm.queries import shingle_duplicates
from mealspark.llm.shingles import Similarity
from tests.builders import read_sample_rows
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    find_connected_components,
    generate_words,
    with_clashing_columns,
    split_words,
)


def brute_force_groups(
    texts: dict[int, str | None], similarity: Similarity
) -> list[tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + similarity.words]) for start in starts
        }
    edges = [
        (doc_id, other_id)
        for (doc_id, a), (other_id, b) in combinations(shingles.items(), 2)
        if 0 < similarity.percent * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        and 100 * (overlap := len(a & b))
        >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    ]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [f"new{rng.random()}"][
            : rng.randint(0, 3)
        ]
    return words


def generate_near_duplicates(rng: Random) -> list[str]:
    """Generate near-duplicates with similarities above and below any threshold.

    Includes star-shaped clusters with and without their original, chains of edits, and texts sharing a footer.
    """
    texts, footer = [], generate_words(rng, 60)
    for n_words in (12, 40, 120, 300):
        original, omitted_original, chain_words = (
            generate_words(rng, n_words) for _ in range(3)
        )
        texts += [
            original,
            *(
                apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 25))
                for _ in range(30)
            ),
        ]
        texts += [
            apply_random_edits(rng, omitted_original, rng.randint(1, 1 + n_words // 40))
            for _ in range(30)
        ]
        texts += [
            chain_words := apply_random_edits(rng, chain_words, 1 + n_words // 100)
            for _ in range(20)
        ]
    texts += [generate_words(rng, rng.randint(0, 30)) + footer for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(80)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("similarity", "extra_orders"),
    [(Similarity(4, 85), 2), (Similarity(5, 80), 3), (Similarity(2, 50), 0)],
    ids=str,
)
def test_groups_match_brute_force(spark, similarity, extra_orders):
    texts = generate_near_duplicates(Random(similarity.percent)) + EDGE_CASE_TEXTS
    docs_df = with_clashing_columns(
        documents(spark, texts), "identity", "node", "size", "component_id"
    )
    assert_rows_equal(
        jaccard_groups(docs_df, similarity, extra_orders),
        brute_force_groups(dict(enumerate(texts)), similarity),
    )


def test_sample_corpus_groups_match_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    assert_rows_equal(
        shingle_duplicates(spark, data_dir),
        brute_force_groups(texts, Similarity(4, 85)),
    )


def test_handles_threshold_boundary_ascii_case_and_edge_case_ids(spark):
    shared_prefix = " ".join(ascii_lowercase[:17])
    rows = [
        (5, f"{shared_prefix} r s t"),
        (-3, shared_prefix.upper()),
        (7, f"{shared_prefix} 1 2 3 4"),
        (8, "É"),
        (9, "é"),
        (9, "é"),
        (None, "é"),
        (None, "alone"),
        (5, "another text under a used id"),
    ]
    expected = [
        (5, 20, -3),
        (-3, 17, -3),
        (7, 21, 7),
        (8, 1, 8),
        (9, 1, 9),
        (9, 1, 9),
        (None, 1, 9),
        (None, 1, None),
    ]
    assert_rows_equal(
        jaccard_groups(create_df(spark, "documents", rows), Similarity(1, 85)),
        [*expected, (5, 6, 5)],
    )


def test_connects_large_cluster_with_few_candidate_pairs(spark, monkeypatch):
    rng = Random(0)
    original = generate_words(rng, 200)
    docs_df = documents(
        spark, (" ".join(apply_random_edits(rng, original, 1)) for _ in range(1500))
    )
    verify = jaccard_join._verified_links
    pair_counts = []

    def count_and_verify(candidates_df, *args):
        pair_counts.append(
            candidates_df.select("node", "other_node").distinct().count()
        )
        return verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified_links", count_and_verify)
    assert_rows_equal(
        jaccard_groups(docs_df).groupBy("component_id").count(), [(0, 1500)]
    )
    assert sum(pair_counts) < 5 * 1500


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(Random(0), 100))
    rows = [
        (4, text),
        (2, f"{text} more"),
        (None, text),
        (6, "twice"),
        (6, "twice"),
        (7, None),
        (8, " "),
        (9, "own"),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, "documents", rows), "identity", "row", "count"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "row"),
        [(doc_id, "untouched") for doc_id in (2, 6, 7, 8, 9)],
    )
