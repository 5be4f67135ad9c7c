"""Test source mixing against hand-computed targets and a pure Python reference."""

from collections import Counter
from itertools import cycle
from random import Random

import pytest

from mealspark.llm import mixing
from mealspark.llm.mixing import cyclic_weights, mix_sources, plan_mix
from mealspark.llm.queries import source_mix
from tests.builders import read_sample_rows
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_words,
    with_clashing_columns,
    split_words,
)

CORPUS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(source_sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = {}
    while True:
        rate = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan_df, rows: list[tuple]) -> None:
    """Assert that the plan meets the reference targets for corpus ``rows`` of (doc_id, text, source)."""
    source_sizes = Counter()
    sampled_counts = Counter()
    plan_by_id = {row.doc_id: row for row in plan_df.collect()}
    for doc_id, text, source in rows:
        source_sizes[source] += len(split_words(text))
        sampled_counts[source] += plan_by_id[doc_id].taken
    targets = reference_targets(source_sizes)
    assert len(plan_by_id) == len(rows) and all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    for doc_id, text, source in rows:
        row = plan_by_id[doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_sample_corpus_meets_targets_without_python_udfs(spark, data_dir, monkeypatch):
    physical_plans = []
    materialize = mixing.materialize
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda *args: physical_plans.append(get_physical_plan(args[0]))
        or materialize(*args),
    )
    plan_df = source_mix(spark, data_dir)
    docs = read_sample_rows(data_dir, "documents")
    assert_meets_targets(
        plan_df, [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs]
    )
    assert not any(
        keyword in plan
        for plan in [*physical_plans, get_physical_plan(plan_df)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark, configure):
    rng = Random(0)
    sources = ["hot"] * 20 + ["B", "a", "\uff5e", "🥣", None, ""]
    rows = [
        (i, " \n".join(generate_words(rng, rng.randint(1, 40))), rng.choice(sources))
        for i in range(300)
    ]
    rows += [(300 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS[:-1])] + [
        (-1, None, "wordless")
    ]
    docs_df = create_df(spark, CORPUS_SCHEMA, rows)
    docs_df = with_clashing_columns(docs_df, "key", "size", "row", "use", "epochs")
    weights_df = cyclic_weights(docs_df, [5, 2, 1])
    plan_df = plan_mix(docs_df, weights_df)
    assert_meets_targets(plan_df, rows)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mixed_df = mix_sources(docs_df.repartition(5), weights_df)
    assert mixed_df.columns == docs_df.columns
    texts = {doc_id: text for doc_id, text, _ in rows}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.key == "untouched"
        word_counts[row.doc_id] += len(split_words(row.text))
    assert_rows_equal(
        plan_df.where("taken > 0").select("doc_id", "taken"), word_counts.items()
    )


def test_targets_with_epoch_cap_duplicates_and_missing_weights(spark):
    rows = [
        (1, "a b", "small"),
        (None, "w " * 30, "large"),
        (3, "w " * 8, "unweighted"),
    ]
    rows += [(4, "w " * 10, "copies")] * 2
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [
            ("small", 10.0),
            ("large", 1.0),
            ("large", 2.0),
            ("copies", 1.0),
            ("absent", 9.0),
        ],
    )
    # "small" is capped at 6 of the 60 words. The remaining 54 are split 2:1 between "large" and "copies".
    expected = [
        (1, 2, 2, 6.0, 6),
        (None, 30, 30, 36.0, 36),
        (3, 8, 8, 0.0, 0),
        *[(4, 10, 20, 18.0, 9)] * 2,
    ]
    assert_rows_equal(
        plan_mix(create_df(spark, CORPUS_SCHEMA, rows), weights_df).drop("source"),
        expected,
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = create_df(spark, "documents", [(1, "a b c", None, "only")])
    plan_df = plan_mix(
        docs_df,
        create_df(spark, WEIGHTS_SCHEMA, [("only", 1.0)]),
        total_share=10,
        max_epochs=2,
    )
    assert_rows_equal(plan_df.select("target", "taken"), [(6.0, 6)])
