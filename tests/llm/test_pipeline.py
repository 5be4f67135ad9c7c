"""Test each pipeline stage, and run every query on empty tables. The injected texts are synthetic."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest

import corpus_pipeline
from mealspark.llm import queries
from mealspark.llm.pii_spans import find_base_spans
from mealspark.llm.shingles import Similarity
from tests.builders import read_sample_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_jaccard_join import brute_force_groups

QUERIES = [
    queries.toxicity_scores,
    queries.embedding_duplicates,
    queries.source_mix,
    queries.quality_scores,
    queries.url_verdicts,
    queries.training_shards,
    queries.personal_data,
    queries.bpe_round_trip,
    queries.shingle_duplicates,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name in queries.CORPUS_SCHEMAS:
        create_df(spark, table_name, []).write.parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path):
    base_text = " ".join(generate_words(Random(0), 200))
    injected = [
        f"{base_text} you stupid idiot, worthless trash",
        base_text,
        f"{base_text} again",
        "mail jo@example.org",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        tuple(row.values()) for row in read_sample_rows(data_dir, "documents")[:300]
    ]
    rows += [
        (5000 + i, text, None, None, len(text or "")) for i, text in enumerate(injected)
    ] + [(None, "no id")]
    docs_df = with_clashing_columns(
        create_df(spark, "documents", rows),
        "score",
        "identity",
        "row",
        "key",
        "token_ids",
    )
    columns, outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        outputs.append(docs_df.collect())
    filtered, deduplicated, redacted = (
        {row.doc_id: row.text for row in output} for output in outputs[:3]
    )
    mixed, encoded = outputs[3:]

    non_toxic_ids = {
        row["doc_id"]
        for row in read_sample_rows(data_dir, "labels")
        if row["doc_id"] < 300 and not row["toxic"]
    }
    assert 5000 not in filtered and filtered.keys() >= {
        None,
        *range(5001, 5000 + len(injected)),
    }
    assert len(non_toxic_ids - filtered.keys()) <= 0.02 * len(non_toxic_ids)

    groups = brute_force_groups(
        {doc_id: text for doc_id, text in filtered.items() if doc_id is not None},
        Similarity(5, 80),
    )
    assert (
        deduplicated.keys() == {None, *(component_id for _, _, component_id in groups)}
        and 5002 not in deduplicated
    )

    assert redacted.keys() == deduplicated.keys() and (
        redacted[5003],
        redacted[5004],
    ) == ("mail [EMAIL]", None)
    assert not any(list(find_base_spans(text)) for text in redacted.values() if text)
    assert all(
        redacted[doc_id] == text
        for doc_id, text in deduplicated.items()
        if text and not set(text) & set("@0123456789")
    )

    n_words = sum(len(split_words(text)) for text in redacted.values())
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        n_words, abs=11
    )
    assert all(
        redacted[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in mixed
    )
    assert max(Counter(row.doc_id for row in mixed).values()) == 3

    digests = Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == digests
