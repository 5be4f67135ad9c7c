"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mealspark.llm.boosted_trees import fit_boosted_trees, fit_calibration
from mealspark.llm.pii import fit_pii_detector
from mealspark.llm.pii_examples import (
    inject_synthetic_values,
    generate_synthetic_examples,
)
from mealspark.llm.pii_spans import find_base_spans
from mealspark.llm.queries import personal_data
from mealspark.llm.training import sigmoid
from tests.builders import read_sample_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_physical_plan,
    generate_words,
)

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_%@@..+- (0٣é",
    "1.2",
    "255",
    "256",
    "0000",
    "a@b.c",
    "4111111111111111",
    "+1 555 010",
    "1.2.3.4",
]


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(
        generate_synthetic_examples(
            documents(
                spark, (" ".join(generate_words(Random(i), 60)) for i in range(50))
            )
        )
    )


def redact_texts(spark, detector, texts: list[str | None]) -> list[str]:
    return [
        text
        for (text,) in documents(spark, texts).select(detector.redact("text")).collect()
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert list(find_base_spans(text)) == reference_base_spans(text)


def test_model_redacts_pii_missed_by_base_patterns(spark, detector):
    cases = {
        "🥣 write to jo.doe [at] example [dot] com today": "🥣 write to [EMAIL] today",
        "ring (415) 555-0134 at noon": "ring [PHONE] at noon",
        "Tel. 030 5550134\nor not": "Tel. [PHONE]\nor not",
        "paid 2353820953013749 4111111111111111 twice": "paid 2353820953013749 [CARD] twice",
        "from 2001:db8:85a3::8a2e:370:7334 came": "from [IP] came",
        "their SSN is 123-45-6789.": "their SSN is [SSN].",
        "send it to DE89 3704 0044 0532 0130 00, please": "send it to [IBAN], please",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "10.0.0.1@example.org and +1 (555) 555-0100": "[EMAIL] and [PHONE]",
    }
    assert redact_texts(spark, detector, list(cases)) == list(cases.values())


def test_does_not_redact_hard_negatives_or_edge_case_texts(spark, detector):
    texts = [
        "Released 2024-03-15 12:30:45 as version 4.0, licensed 1999-2024.",
        "order 4111111111111112 and ISBN 978-3-16-148410-0",
        "commit 0123456789abcdef0123456789abcdef01234567",
        "about 8 100 000 people paid 1234567.89 for pkg@2",
        *EDGE_CASE_TEXTS,
    ]
    assert redact_texts(spark, detector, texts) == [text or "" for text in texts]


def test_redacts_pii_at_end_of_long_adversarial_lines(spark, detector):
    texts = [
        f"{fragment * 40_000} jo@example.org"
        for fragment in ("a", "a@", "+", ":", "A-", "1.")
    ]
    assert all(
        text.endswith(" [EMAIL]") for text in redact_texts(spark, detector, texts)
    )


def test_precision_and_recall_on_unseen_synthetic_values(spark, detector):
    rng = Random(99)
    texts, spans = zip(
        *(
            inject_synthetic_values(" ".join(generate_words(rng, 40)), rng)
            for _ in range(400)
        )
    )
    rows = documents(spark, texts).select("doc_id", detector.find("text")).collect()
    predicted = {
        (doc_id, *span[:3])
        for doc_id, doc_spans in rows
        for span in doc_spans
        if not span.base
    }
    base_offsets = {
        (i, offset)
        for i, doc_spans in rows
        for span in doc_spans
        if span.base
        for offset in range(span.start, span.end)
    }
    injected = [(i, span) for i, doc_spans in enumerate(spans) for span in doc_spans]
    expected = {
        (i, *span)
        for i, span in injected
        if all(
            (i, offset) not in base_offsets for offset in range(span.start, span.end)
        )
    }
    assert len(predicted & expected) > 0.93 * len(predicted) and len(
        predicted & expected
    ) > 0.93 * len(expected)


def test_untrained_detector_redacts_only_base_spans(spark):
    untrained = fit_pii_detector(
        create_df(spark, ANNOTATED_SCHEMA, [(None, None), ("no candidate", [None])])
    )
    assert redact_texts(spark, untrained, ["jo@example.org (415) 555-0134"]) == [
        "[EMAIL] (415) 555-0134"
    ]


def test_trees_learn_feature_interaction_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (3000, 4)).astype(float)
    labels = ((features[:, 0] > 6) != (features[:, 2] > 2)).astype(float)
    assert np.array_equal(
        fit_boosted_trees(features[:2000], labels[:2000]).log_odds(features[2000:]) > 0,
        labels[2000:],
    )
    true_log_odds = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(true_log_odds)) < sigmoid(true_log_odds)).astype(float)
    assert fit_calibration(4 * true_log_odds + 2, outcomes) == pytest.approx(
        (0.25, -0.5), abs=0.05
    )


def test_detects_sample_corpus_pii_without_shuffle(spark, data_dir):
    result_df = personal_data(spark, data_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert "Exchange" not in get_physical_plan(result_df)
    for doc in read_sample_rows(data_dir, "documents"):
        base_spans, row = reference_base_spans(doc["text"]), rows_by_id.pop(
            doc["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        added_kinds = {
            span.partition(":")[0]
            for span in row.spans.split(",")
            if span and span not in serialized_spans
        }
        assert set(serialized_spans) <= set(row.spans.split(",")) and (
            "secret" in added_kinds
        ) == ('token = "' in doc["text"].lower())
        assert added_kinds <= {"secret", "card"}
    assert not rows_by_id
