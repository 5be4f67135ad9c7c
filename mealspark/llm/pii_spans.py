"""Extract rule-based PII spans, high-recall candidate spans and candidate features from a line of text.

Every pattern runs in time linear in the line length, even on long runs of letters or digits.
"""

import ipaddress
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")

# Prefilter: every span contains a match, so texts and lines without one can be skipped.
TRIGGER = r"[0-9@]|[\[(](?:at|AT)[\])]"

# The lookbehinds and possessive quantifiers only skip attempts that would fail; they do not change the matches.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r" ?(?:@|[\[(](?:at|AT)[\])]) ?"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?)"
_LOOSE_PATTERNS = {
    "email": re.compile(
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,6}}"
    ),
    "ip": re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "secret": re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+"),
}
_DIGIT_GROUP = re.compile(r"\+?[0-9]++|\([0-9]{1,5}\)")
# Valid digit counts for each numeric kind, and the maximum number of digit groups in a value.
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_MAX_GROUPS = 6

# Context cues that indicate each PII kind, followed by cues that indicate a non-PII value.
_CUES = {
    "email": re.compile(r"mail|contact|kontakt|write|correo|courriel"),
    "ip": re.compile(r"\bip|host|server|client|addr"),
    "card": re.compile(r"card|visa|amex|karte|carte|tarjeta|\bcc\b"),
    "phone": re.compile(r"phone|\bt[eé]l|call|mobil|m[oó]vil|\bfax|cell"),
    "ssn": re.compile(r"\bssn|social security|taxpayer"),
    "iban": re.compile(r"iban|account|konto|compte|cuenta"),
    "secret": re.compile(r"token|key|secret|passw|bearer|auth"),
}
_NON_PII_CUE = re.compile(
    r"order|invoice|isbn|version|commit|\bsha|md5|checksum|serial|\bref|total|track|sku|[$€£] ?$"
)
_YEAR = r"(?:19|20)\d\d"
_DATE = re.compile(
    rf"{_YEAR}[-.][01]\d[-.][0-3]\d|[0-3]?\d[-.][01]?\d[-.]{_YEAR}|{_YEAR}-{_YEAR}"
)
_EMAIL_TLD = re.compile(rf"{_DOT}[^\W\d_]{{2,}}$")
_SSN = re.compile(r"(?!000|666|9)\d{3}([- ]?)(?!00)\d\d\1(?!0000)\d{4}")
_NOT_DIGIT = re.compile(r"[^0-9]")
_RUN = re.compile(r"[^\W_]+")
_DIGITS_BEFORE = re.compile(r"([0-9]+)\)?[ .,:-]?$")
_DIGITS_AFTER = re.compile(r"[ .,:-]?\(?([0-9]+)")
_CONTEXT_CHARS = 24
_PUNCTUATION_CHARS = " .-:+(@_/"

N_FEATURES = len(KINDS) + len(_PUNCTUATION_CHARS) + 19


class Span(NamedTuple):
    """A PII span of one kind. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the last digit is a valid check digit."""
    return (
        sum(map(int, digits[-1::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 if its check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _passes_base_check(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    if kind == "email":
        return True
    digits = _NOT_DIGIT.sub("", value)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 13 <= len(digits) <= 19 and not luhn_remainder(digits)
    )


def find_base_spans(line: str) -> Iterator[Span]:
    """Yield each strict pattern's leftmost matches that pass validation. These are reported regardless of the model."""
    for kind, pattern in _BASE_PATTERNS.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(line)
            if _passes_base_check(kind, match[0])
        )


def find_candidate_spans(line: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Every sequence of adjacent digit groups is considered, so spans may overlap."""
    for kind, pattern in _LOOSE_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(line))
    recent_groups, end = deque(maxlen=_MAX_GROUPS), 0
    for group in _DIGIT_GROUP.finditer(line):
        if line[end : group.start()] not in ("", " ", ".", "-"):
            recent_groups.clear()
        recent_groups.appendleft((group.start(), len(group[0].strip("+()"))))
        end, n_digits = group.end(), 0
        for start, length in recent_groups:
            n_digits += length
            yield from (
                Span(kind, start, end)
                for kind, counts in _DIGIT_COUNTS.items()
                if n_digits in counts
            )


def _is_well_formed(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return bool(_EMAIL_TLD.search(value))
        case "ip":
            try:
                return not ipaddress.ip_address(value).is_reserved
            except ValueError:
                return False
        case "ssn":
            return bool(_SSN.fullmatch(value))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "secret":
            return value.startswith(("sk_", "sk-", "ghp_", "AKIA", "xox"))
    return _passes_base_check(kind, value)


def _neighbour_class(character: str) -> int:
    return (
        3
        if character.isalnum()
        else 2 if character in ('"', "'", "=") else int(bool(character.strip()))
    )


def span_features(line: str, span: Span) -> list[float]:
    """Return a candidate's feature vector of length ``N_FEATURES``: one-hot kind, then format, then context features."""
    value = line[span.start : span.end]
    left_context = line[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    right_context = line[span.end : span.end + _CONTEXT_CHARS]
    digits = _NOT_DIGIT.sub("", value)
    run_lengths = [len(run) for run in _RUN.findall(value)] or [0]
    digits_before = _DIGITS_BEFORE.search(left_context)
    digits_after = _DIGITS_AFTER.match(right_context)
    return [
        *(span.kind == kind for kind in KINDS),
        *map(value.count, _PUNCTUATION_CHARS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(set(value)),
        int(digits[:1] or -1),
        len(run_lengths),
        min(run_lengths),
        max(run_lengths),
        run_lengths[0],
        run_lengths[-1],
        _is_well_formed(span.kind, value),
        bool(_DATE.match(value)),
        bool(_CUES[span.kind].search(left_context)),
        bool(_NON_PII_CUE.search(left_context)),
        _neighbour_class(left_context[-1:]),
        _neighbour_class(right_context[:1]),
        len(digits_before[1]) if digits_before else 0,
        len(digits_after[1]) if digits_after else 0,
    ]
