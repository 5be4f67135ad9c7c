"""Text quality scoring with an additive model over language-agnostic features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealspark.llm import text_arrays
from mealspark.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from mealspark.llm.training import collect_examples, sample_labelled_docs

MAX_TRAINING_ROWS = 50_000

FEATURE_NAMES = (
    "n_characters",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "n_words",
    "word_length",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "distinct_word_pair_share",
    "top_word_share",
    "line_length",
    "finished_line_share",
    "distinct_line_share",
    "distinct_line_character_share",
)

_PLAIN_WORD = r"^[\p{L}\p{M}'’-]+\p{P}?$"
_TERMINAL_PUNCTUATION = r"""[.!?…。"”]\s*$"""
_SHORT_WORD_LENGTH = 3


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _matches(segments: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(segments, pattern).to_numpy(zero_copy_only=False)


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    codepoints, offsets = text_arrays.code_points(texts)
    classes = text_arrays.character_classes(
        ("Lu",), ("L", "M"), ("N",), ("P",), ("S",)
    )[codepoints]
    counts = np.bincount(
        text_arrays.parent_indices(offsets) * 6 + classes, minlength=6 * len(texts)
    ).reshape(-1, 6)
    _, capitals, other_letters, digits, punctuation, symbols = counts.T
    n_characters = np.diff(offsets)
    return {
        "n_characters": n_characters,
        "letter_share": _safe_ratio(capitals + other_letters, n_characters),
        "capital_share": _safe_ratio(capitals, capitals + other_letters),
        "digit_share": _safe_ratio(digits, n_characters),
        "punctuation_share": _safe_ratio(punctuation, n_characters),
        "symbol_share": _safe_ratio(symbols, n_characters),
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = text_arrays.split_words(texts)
    rows = text_arrays.parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    n_codes = len(words.distinct)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    row_word_keys = rows * n_codes + words.codes
    distinct_keys, counts = np.unique(row_word_keys, return_counts=True)
    distinct_rows, distinct_codes = np.divmod(distinct_keys, n_codes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_rows, counts)
    bigrams = text_arrays.sorted_distinct(
        (row_word_keys[:-1] * n_codes + words.codes[1:])[rows[:-1] == rows[1:]]
    )

    def mean(values_by_code: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.bincount(
                distinct_rows, values_by_code[distinct_codes] * counts, len(texts)
            ),
            n_words,
        )

    return {
        "n_words": n_words,
        "word_length": mean(lengths),
        "short_word_share": mean(lengths <= _SHORT_WORD_LENGTH),
        "plain_word_share": mean(_matches(words.distinct, _PLAIN_WORD)),
        "distinct_word_share": _safe_ratio(
            np.bincount(distinct_rows, minlength=len(texts)), n_words
        ),
        "distinct_word_pair_share": _safe_ratio(
            np.bincount(bigrams // n_codes**2, minlength=len(texts)), n_words - 1
        ),
        "top_word_share": _safe_ratio(top_word_counts, n_words),
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = text_arrays.split_lines(texts)
    rows = text_arrays.parent_indices(lines.offsets)
    n_lines = np.diff(lines.offsets)
    n_codes = len(lines.distinct)
    lengths = pc.utf8_length(lines.distinct).to_numpy()
    n_characters = np.bincount(rows, lengths[lines.codes], len(texts))
    n_punctuated = np.bincount(
        rows, _matches(lines.distinct, _TERMINAL_PUNCTUATION)[lines.codes], len(texts)
    )
    distinct_rows, distinct_codes = np.divmod(
        text_arrays.sorted_distinct(rows * n_codes + lines.codes), n_codes
    )
    n_distinct_characters = np.bincount(
        distinct_rows, lengths[distinct_codes], len(texts)
    )
    return {
        "line_length": _safe_ratio(n_characters, n_lines),
        "finished_line_share": _safe_ratio(n_punctuated, n_lines),
        "distinct_line_share": _safe_ratio(
            np.bincount(distinct_rows, minlength=len(texts)), n_lines
        ),
        "distinct_line_character_share": _safe_ratio(
            n_distinct_characters, n_characters
        ),
    }


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text, in ``FEATURE_NAMES`` order. Ratios with a zero denominator are 0."""
    features = (
        _character_features(texts) | _word_features(texts) | _line_features(texts)
    )
    return np.column_stack([features[name] for name in FEATURE_NAMES])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. The feature indices of its terms refer to ``FEATURE_NAMES``."""

    tables: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality, without a shuffle. Null is scored as empty."""
        return text_arrays.map_texts(
            text,
            lambda texts: pa.array(
                self.tables.probabilities(extract_text_features(texts))
            ),
            "double",
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityModel:
    """Fit the quality classifier on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Features are extracted on the executors for at most ``max_training_rows`` labelled texts, so no text is collected
    to the driver. Null texts are treated as empty, null ids and labels are ignored, and texts are deduplicated. With
    no labels, every text scores 1/3.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return text_arrays.as_lists(
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
            extract_text_features(texts).ravel(),
        )

    examples = sample_labelled_docs(docs, labels, max_training_rows).select(
        text_arrays.map_texts("text", featurize, "array<double>").alias("features"),
        "label",
        F.xxhash64("text").alias("draw"),
    )
    return QualityModel(
        fit_additive_model(
            *collect_examples(examples, len(FEATURE_NAMES), max_training_rows), settings
        )
    )
