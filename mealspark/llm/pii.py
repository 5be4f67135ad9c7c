"""Detect and redact PII by scoring high-recall candidates with boosted trees and calibrated thresholds.

Strictly formatted emails, IPv4 addresses, card numbers and international phone numbers are the base spans and are
always reported. The model adds what those rules miss, such as obfuscated emails, national phone numbers, card numbers
adjacent to other numbers, IPv6 addresses, social security and account numbers, and credentials. Inference needs no
shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from mealspark.distributed.python_tasks import map_records
from mealspark.llm.boosted_trees import BoostedTrees, fit_boosted_trees, fit_calibration
from mealspark.llm.pii_spans import (
    KINDS,
    N_FEATURES,
    TRIGGER,
    Span,
    find_base_spans,
    find_candidate_spans,
    span_features,
)
from mealspark.llm.text_arrays import map_texts, sanitize_text
from mealspark.llm.training import collect_examples, sigmoid

MAX_TRAINING_CANDIDATES = 50_000

_CALIBRATION_SHARE = 0.3
_CANDIDATE_BATCH_SIZE = 4096
_TRIGGER = re.compile(TRIGGER)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, line) for each line that may contain PII. Spans never cross a line feed."""
    position = 0
    while match := _TRIGGER.search(text, position):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        position = len(text) if end < 0 else end
        yield start, text[start:position]


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)


def _iter_candidate_features(text: str) -> Iterator[tuple[Span, list[float]]]:
    for offset, line in _iter_candidate_lines(text):
        for span in find_candidate_spans(line):
            yield _shift_span(span, offset), span_features(line, span)


def _resolve_overlaps(
    text: str, accepted: list[tuple[float, Span]]
) -> list[tuple[str, int, int, bool]]:
    """Return all base spans plus non-overlapping accepted spans, chosen greedily by descending probability."""
    spans = [
        (*_shift_span(span, offset), True)
        for offset, line in _iter_candidate_lines(text)
        for span in find_base_spans(line)
    ]
    covered = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        covered[start:end] = True
    for _, span in sorted(
        accepted, key=lambda entry: (-entry[0], entry[1].start - entry[1].end, entry[1])
    ):
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            spans.append((*span, False))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII model: boosted trees, a log-odds calibration slope and offset, and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    def find(self, text: Column | str) -> Column:
        """Return all PII spans as structs of ``kind``, ``start``, ``end`` and ``base``, sorted by kind and then start.

        Offsets are zero-based code points, and ``end`` is exclusive. Base spans of different kinds may overlap. Spans
        added by the model never overlap another span, and probability ties go to the longer one. A null or empty
        text has no spans.
        """
        return_type = "array<struct<kind: string, start: int, end: int, base: boolean>>"
        return map_texts(
            text, lambda texts: pa.array(self._spans(texts), _SPANS_TYPE), return_type
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each span, or run of overlapping spans, with a tag such as ``[EMAIL]``. Null becomes an empty string."""
        return map_texts(
            text,
            lambda texts: pa.array(
                map(_mask_spans, texts.to_pylist(), self._spans(texts)), pa.string()
            ),
            "string",
        )

    def _spans(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER))
        candidate_texts = dict(
            zip(indices.to_pylist(), texts.take(indices).to_pylist())
        )
        accepted = {index: [] for index in candidate_texts}
        candidates = (
            (index, *candidate)
            for index, text in candidate_texts.items()
            for candidate in _iter_candidate_features(text)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            log_odds = self.trees.log_odds(
                np.array([features for _, _, features in batch], np.float64)
            )
            for (index, span, _), probability in zip(
                batch, sigmoid(self.slope * log_odds + self.offset).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[index].append((probability, span))
        return [
            (
                _resolve_overlaps(candidate_texts[index], accepted[index])
                if index in candidate_texts
                else []
            )
            for index in range(len(texts))
        ]


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold that minimizes misclassification cost, choosing the middle one on ties.

    Without positive examples the threshold is infinite, so the model never adds spans of that kind.
    """
    if not labels.any():
        return np.inf
    grid = np.linspace(0.1, 0.9, 33)
    predictions = probabilities >= grid[:, None]
    costs = false_negative_cost * (~predictions @ labels) + predictions @ (1 - labels)
    best_thresholds = grid[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])


def fit_pii_detector(
    annotated_docs: DataFrame,
    false_negative_cost: float = 2.0,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> PiiDetector:
    """Fit the detector to rows of ``text`` and ``spans``, a list of structs of ``kind``, ``start`` and ``end``.

    Candidates and their features are extracted on the executors, and labeled positive if they exactly match an
    annotated span. At most ``max_candidates``, sampled by hash, are collected to the driver. A holdout set is used to
    calibrate the trees and tune each kind's threshold, with a false negative costing ``false_negative_cost`` times as
    much as a false positive. Null texts and lists are treated as empty. Without training examples, the detector finds
    only the base spans.
    """

    def extract_examples(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in row["spans"] or ()
                if span
            }
            seed = xxhash.xxh3_64_intdigest(row["text"].encode())
            for span, features in _iter_candidate_features(row["text"]):
                sample_key = xxhash.xxh3_64_intdigest(repr(span).encode(), seed) >> 1
                yield {
                    "features": list(map(float, features)),
                    "label": int(span in true_spans),
                    "draw": sample_key,
                }

    schema = StructType.fromDDL("features array<double>, label int, draw long")
    examples = map_records(
        annotated_docs.select(sanitize_text("text").alias("text"), "spans"),
        extract_examples,
        schema,
    )
    feature_matrix, labels = collect_examples(examples, N_FEATURES, max_candidates)
    n_holdout = int(len(feature_matrix) * _CALIBRATION_SHARE)
    trees = fit_boosted_trees(feature_matrix[n_holdout:], labels[n_holdout:])
    feature_matrix, labels = feature_matrix[:n_holdout], labels[:n_holdout]
    log_odds = trees.log_odds(feature_matrix)
    slope, offset = fit_calibration(log_odds, labels)
    probabilities = sigmoid(slope * log_odds + offset)
    thresholds = {
        kind: _min_cost_threshold(
            probabilities[is_kind], labels[is_kind], false_negative_cost
        )
        for kind, is_kind in zip(KINDS, feature_matrix.T == 1)
    }
    return PiiDetector(trees, slope, offset, thresholds)
