"""Test the toxicity and quality classifiers on held-out data. The insults and low-quality texts are synthetic."""

import re
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from mealspark.llm import queries
from mealspark.llm.additive_model import BoostingSettings, fit_additive_model
from mealspark.llm.quality import FEATURE_NAMES, fit_quality, extract_text_features
from mealspark.llm.toxicity import (
    ToxicitySettings,
    _iter_ngram_hashes,
    _deduplicate_per_row,
    drop_toxic,
    fit_toxicity,
)
from mealspark.llm.training import sample_labelled_docs
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_physical_plan,
    generate_words,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = Random(0)
    texts = [generate_words(rng, rng.randint(5, 80)) for _ in range(400)]
    for words in texts[::5]:
        words.insert(
            rng.randrange(len(words)), rng.choice(["grexnob", "Twerbix!", "flumpoq,"])
        )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i in range(len(texts))]
    )
    return fit_toxicity(
        with_clashing_columns(
            documents(spark, map(" ".join, texts)), "label", "features"
        ),
        labels_df,
    )


@pytest.mark.parametrize(
    ("query", "column", "fold", "n_folds", "threshold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0, 5, 0.5, 0.95),
        (queries.quality_scores, "quality", 2, 4, 0.7, 0.98),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_accuracy_exceeds_minimum(
    spark, large_data_dir, query, column, fold, n_folds, threshold, accuracy
):
    scored_df = query(spark, large_data_dir)
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    )
    pdf = scored_df.join(
        queries.read_corpus(spark, large_data_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(pdf) == queries.read_corpus(spark, large_data_dir, "documents").count()
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in pdf.doc_id
    ]
    assert (
        pdf.score.between(0, 1).all()
        and (pdf.predicted == (pdf.score >= threshold)).all()
    )
    held_out = pdf[pdf.held_out].dropna()
    assert (held_out.predicted == held_out[column]).groupby(
        held_out[column]
    ).mean().mean() > accuracy


def test_training_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = create_df(
        spark,
        "documents",
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")],
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 1), (3, 0), (4, None), (5, 7), (None, 1), (9, 0)],
    )
    assert_rows_equal(
        sample_labelled_docs(docs_df, labels_df, 100), [("a", 1), ("", 0)]
    )
    large_labels_df = create_df(spark, LABELS_SCHEMA, [(i, 0) for i in range(50)])
    assert (
        sample_labelled_docs(
            documents(spark, map(str, range(50))), large_labels_df, 7
        ).count()
        == 7
    )


def test_ngram_counts_match_padded_words_across_window_boundaries():
    sizes = ToxicitySettings().ngram_sizes
    texts = [
        "",
        "a",
        "Ab, ab! ABC",
        " ".join(generate_words(Random(1), 30_000)),
        "x" * 70_000 + "y",
        "昼食です",
    ]
    padded = [
        {f" {word} " for word in re.findall(r"\w+", text.lower())} for text in texts
    ]
    expected = [
        len({w[i : i + n] for w in words for n in sizes for i in range(len(w) - n + 1)})
        for words in padded
    ]
    row_indices, _ = _deduplicate_per_row(_iter_ngram_hashes(pa.array(texts), sizes))
    assert np.bincount(row_indices, minlength=len(texts)).tolist() == expected


def test_features_are_scaled_by_log_count_ratio(spark):
    texts = [f"zzz {i}" for i in range(30)] + [f"ok {i}" for i in range(30, 120)]
    labels_df = create_df(spark, LABELS_SCHEMA, [(i, int(i < 30)) for i in range(120)])
    features = fit_toxicity(
        documents(spark, texts), labels_df, ToxicitySettings(ngram_sizes=(5,))
    ).features
    row_indices, _, values = features.measure(
        pa.array(["zzz", "", "ZZZ zzz", "zzz " * 50_000])
    )
    assert row_indices.tolist() == [0, 2, 3]
    assert values == pytest.approx(
        np.log(((30 + 0.25) / 30) / (0.75 / 90)) * (1 + np.log([1, 2, 50_000]))
    )


def test_detects_insult_at_end_of_long_text(spark, insult_model):
    clean = " ".join(generate_words(Random(2), 200_000))
    docs_df = with_clashing_columns(
        documents(spark, [clean, f"{clean} GREXNOB", "twerbix", "twerbix", None]),
        "score",
    )
    filtered_df = drop_toxic(docs_df, insult_model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"), [(0, "untouched"), (4, "untouched")]
    )


def test_edge_case_texts_are_not_toxic(spark, insult_model):
    scores = [
        score
        for (score,) in documents(spark, EDGE_CASE_TEXTS)
        .select(insult_model.score("text"))
        .collect()
    ]
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores)


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize("label", [None, 0, 1])
def test_predicts_constant_class_for_missing_or_single_class_labels(spark, fit, label):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = fit(
        docs_df,
        create_df(
            spark, LABELS_SCHEMA, [(i, label) for i in range(len(EDGE_CASE_TEXTS))]
        ),
    )
    assert {
        score >= 0.5 for (score,) in docs_df.select(model.score("text")).collect()
    } == {label == 1}
    assert documents(spark, []).select(model.score("text")).collect() == []


def test_text_features_match_hand_computed_values():
    empty_features, features = extract_text_features(
        pa.array(["", "Go on.\nGo on.\n\nSALE $42"])
    )
    assert not empty_features.any()
    assert dict(zip(FEATURE_NAMES, features)) == pytest.approx(
        {
            "n_characters": 23,
            "letter_share": 12 / 23,
            "capital_share": 6 / 12,
            "digit_share": 2 / 23,
            "punctuation_share": 2 / 23,
            "symbol_share": 1 / 23,
            "n_words": 6,
            "word_length": 17 / 6,
            "short_word_share": 5 / 6,
            "plain_word_share": 5 / 6,
            "distinct_word_share": 4 / 6,
            "distinct_word_pair_share": 4 / 5,
            "top_word_share": 2 / 6,
            "line_length": 20 / 3,
            "finished_line_share": 2 / 3,
            "distinct_line_share": 2 / 3,
            "distinct_line_character_share": 14 / 20,
        }
    )


def test_text_features_are_independent_of_batching():
    texts = pa.array(text or "" for text in EDGE_CASE_TEXTS)
    unbatched_features = np.concatenate(
        [extract_text_features(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert np.array_equal(extract_text_features(texts), unbatched_features)


def test_learning_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(n_pairs: int):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingSettings(n_pairs=n_pairs)
        )
        return (
            model,
            ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(n_pairs=1)
    assert (
        model.terms[-1].features == (1, 3)
        and accuracy > 0.95
        and fit_and_evaluate(n_pairs=0)[1] < 0.6
    )
