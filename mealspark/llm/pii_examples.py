"""Generate synthetic training examples for the PII detector, for corpora without annotations.

Synthetic PII values and hard negatives are injected into passages from the corpus itself. All values are randomly
generated, not taken from real people. Hand-annotated texts can be used instead or in addition.
"""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.llm.pii_spans import KINDS, TRIGGER, Span, iban_remainder, luhn_remainder
from mealspark.llm.text_arrays import map_texts, sanitize_text
from mealspark.llm.training import hash_sample

N_PASSAGES = 2000

_PASSAGE_LENGTH = 240
_VALUES_PER_PASSAGE = 4
_EXAMPLE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)

# In a template, the placeholder "{d4}" expands to four random characters from alphabet "d".
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "s": "12",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase + string.digits,
    "x": "0123456789abcdef",
    "a": string.ascii_letters + string.digits,
}
_PII_TEMPLATES = {
    "email": [
        "{l5}.{l6}@{l7}.com",
        "{l4}{d2}@{l5}{d1}.{l7}.org",
        "{l6} [at] {l5} [dot] com",
        "{l7}(at){l6}.de",
        "{l5} @ {l8}.net",
        "{l3}é{l3}@{l4}ü{l2}.fr",
        "{l4}.{l4}(at){l5}(dot){l2}",
    ],
    "ip": [
        "2001:{x3}:{x4}:{x4}:{x4}:{x4}:{x3}:{x4}",
        "2a0{d1}:{x4}::{x4}:{x2}",
        "fe80::{x4}:{x4}:{x4}:{x3}",
        "2001:{x3}::{d1}",
    ],
    "card": [
        "4{d15}",
        "5{d15}",
        "4{d3} {d4} {d4} {d4}",
        "5{d3}-{d4}-{d4}-{d4}",
        "4{d3}.{d4}.{d4}.{d4}",
        "37{d2} {d6} {d5}",
    ],
    "phone": [
        "+1 ({d3}) {d3}-{d4}",
        "({n1}{d2}) {d3}-{d4}",
        "{n1}{d2}-{d3}-{d4}",
        "{n1}{d2}.{d3}.{d4}",
        "+{n2} {d2} {d4} {d4}",
        "0{n1} {d2} {d2} {d2} {d2}",
        "0{n1}{d2} {d7}",
        "+{n2}{d9}",
        "0{n2} {d4} {d4}",
    ],
    "ssn": [
        "{s1}{d2}-{d1}{n1}-{d3}{n1}",
        "5{d2}-{d1}{n1}-{d3}{n1}",
        "0{n2}-{n2}-{d3}{n1}",
    ],
    "iban": [
        "DE00{d18}",
        "DE00 {d4} {d4} {d4} {d4} {d2}",
        "GB00 {u4} {d4} {d4} {d4} {d2}",
        "ES00{d20}",
        "FR00{d23}",
    ],
    "secret": ["sk_{l4}_{a23}{d1}", "ghp_{a35}{d1}", "AKIA{u15}{d1}"],
}
# Context cues that may precede a value of each kind.
_PII_CUES = {
    "email": ["Email:", "contact", "write to", "correo"],
    "ip": ["IP", "client", "host address"],
    "card": ["card number", "Visa", "Karte:", "tarjeta"],
    "phone": ["phone:", "Tel.", "call", "mobile", "Fax"],
    "ssn": ["SSN", "social security no."],
    "iban": ["IBAN", "account", "Konto:"],
    "secret": ["token =", "api_key:", "password", "Bearer", "secret ="],
}
# Templates that count as PII only when preceded by a context cue.
_AMBIGUOUS_TEMPLATES = {
    "phone": ["{n1}{d9}", "{n1}{d2}-{d4}", "{n1}{d2} {d3} {d3}"],
    "ssn": ["{s1}{d3}{n1}{d3}{n1}"],
    "secret": ["{x32}", "{x40}", "{x64}", "{a23}{d1}", "{a39}{d1}"],
}
# Hard negatives: dates, amounts, ISBNs, version numbers, number sequences, serial numbers, identifiers and handles.
_NON_PII_TEMPLATES = [
    "20{s1}{d1}-0{n1}-{s1}{d1}",
    "{s1}{d1}.0{n1}.19{d2}",
    "20{s1}{d1}-0{n1}-{s1}{d1} 1{d1}:{s1}{d1}:{s1}{d1}",
    "19{d2}-20{d2}",
    "{n1} {d3} {d3}",
    "{n2}.{d3}.{d3}",
    "{n1}.{d8}",
    "{n1}{d5}.{d2}",
    "978-{d1}-{d3}-{d5}-{d1}",
    "978{d10}",
    "{n1}.{d2}.{d4}.{d3}",
    "{d2} {d2} {d1} {d3} {d2} {d2}",
    "{d1} {d1} {d2} {d2} {d2} {d3} {d3}",
    "19{d2} 19{d2} 20{d2} 20{d2}",
    "{d7}",
    "{d8}",
    "{d12}",
    "1{d12}",
    "{d5}-{d4}",
    "{x8}-{x4}-{x4}-{x4}-{x12}",
    "{l6}_{l8}_{d2}",
    "{l5}/{l7}/{d4}/{l6}",
    "{l5}@{d1}.{d2}.{d1}",
    "{l6} @{l7}",
    "{d2} @ {d1}.{d2}",
    "{l4}@{l6}",
    "{l3}::{l5}{d1}",
    "AB{d2}{u12}",
    "{d3}.{n3}.9{d2}.{d2}",
]
_NON_PII_CUES = [
    "order",
    "Invoice",
    "ISBN",
    "version",
    "commit",
    "checksum",
    "serial",
    "ref",
    "total",
    "tracking",
]
# (prefix, suffix) templates placed directly around a value.
_CONTEXT_AFFIXES = [
    ("", ""),
    ("", ""),
    ("", "."),
    ("", ","),
    ('"', '"'),
    ("", "\n"),
    ("1{d11} ", ""),
    ("", " 1{d11}"),
]


def _fill_template(template: str, rng: Random) -> str:
    return re.sub(
        r"\{(\w)(\d+)\}",
        lambda match: "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2]))),
        template,
    )


def _with_check_digit(number: str, checksum_offset: int = 0) -> str:
    return number[:-1] + str(
        (checksum_offset - luhn_remainder(re.sub(r"\D", "", number[:-1]) + "0")) % 10
    )


def _generate_pii_value(rng: Random) -> tuple[str, str, str]:
    """Generate a synthetic PII value as (kind, context cue, value). The cue may be empty."""
    kind = rng.choice(KINDS)
    templates = _PII_TEMPLATES[kind]
    cues = _PII_CUES[kind]
    template = rng.choice(templates + _AMBIGUOUS_TEMPLATES.get(kind, []))
    value = _fill_template(template, rng)
    if kind == "card":
        value = _with_check_digit(value)
    elif kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return (
        kind,
        rng.choice(cues) if template not in templates or rng.random() < 0.4 else "",
        value,
    )


def _generate_non_pii_value(rng: Random) -> tuple[None, str, str]:
    """Generate a hard negative, such as a card number with a bad check digit or an ambiguous value with no PII cue."""
    if rng.random() < 0.15:
        value = _with_check_digit(
            _fill_template(rng.choice([*_PII_TEMPLATES["card"][0], "{d16}"]), rng),
            rng.randint(1, 9),
        )
    else:
        value = _fill_template(
            rng.choice(sum(_AMBIGUOUS_TEMPLATES.values(), _NON_PII_TEMPLATES)), rng
        )
    return None, rng.choice(_NON_PII_CUES) if rng.random() < 0.4 else "", value


def inject_synthetic_values(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic PII and non-PII values between the passage's words, and return the text and its PII spans."""
    words = re.sub(TRIGGER, "", passage).split()
    text, spans, prev_position = "", [], 0
    for position in sorted(rng.choices(range(len(words) + 1), k=_VALUES_PER_PASSAGE)):
        kind, cue, value = (
            _generate_pii_value(rng)
            if rng.random() < 0.5
            else _generate_non_pii_value(rng)
        )
        prefix, suffix = (
            _fill_template(template, rng) for template in rng.choice(_CONTEXT_AFFIXES)
        )
        text += (
            " ".join(filter(None, [*words[prev_position:position], cue])) + " " + prefix
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (value.upper() if rng.random() < 0.1 else value) + suffix + " "
        prev_position = position
    return text + " ".join(words[prev_position:]), spans


def generate_synthetic_examples(
    docs: DataFrame, n_passages: int = N_PASSAGES
) -> DataFrame:
    """Generate ``n_passages`` rows of (``text``, ``spans``) using passages hash-sampled from the ``text`` of ``docs``.

    Passages are reused if the corpus is small. An empty corpus gives values with no surrounding passage.
    """
    start = 1 + F.pmod(
        F.hash("doc_id"), F.greatest(F.length("text") - _PASSAGE_LENGTH, F.lit(1))
    )
    excerpts = docs.select(
        "doc_id",
        sanitize_text(F.substring("text", start, _PASSAGE_LENGTH)).alias("passage"),
    )
    passages = [
        row.passage for row in hash_sample(excerpts, n_passages, "doc_id").collect()
    ] or [""]

    def generate_batch(seeds: pa.Array) -> pa.Array:
        examples = [
            inject_synthetic_values(passages[int(seed) % len(passages)], Random(seed))
            for seed in seeds.to_pylist()
        ]
        return pa.array(examples, _EXAMPLE_TYPE)

    return_type = (
        "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
    )
    example = map_texts(F.col("id").cast("string"), generate_batch, return_type)
    return (
        docs.sparkSession.range(n_passages)
        .select(example.alias("example"))
        .select("example.*")
    )
