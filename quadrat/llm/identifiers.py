"""Detect email addresses, IP addresses, card numbers and phone numbers in text by pattern matching."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_digits = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


# The regex and validator for each kind. The email and IP patterns also consume incomplete candidates, which then fail
# validation; restarting the search inside such a candidate would take quadratic time.
_IDENTIFIER_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
IDENTIFIER_KINDS = tuple(_IDENTIFIER_RULES)
# A text that does not match this pattern cannot contain an identifier.
_PREFILTER_PATTERN = "[@0-9]"


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, in ``IDENTIFIER_KINDS`` order."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _IDENTIFIER_RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def texts_with_identifiers(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and identifier spans of each text that contains an identifier."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        if spans := find_identifiers(text):
            yield row, text, spans


def extract_email_terms(text: str, span: Span) -> list[str]:
    """Return the lowercase alphanumeric tokens of an email address, or an empty list for other identifier kinds."""
    return (
        re.findall("[a-z0-9]+", text[span.start : span.end].lower())
        if span.kind == "email"
        else []
    )


def normalize_identifier(text: str, span: Span) -> str:
    """Return a canonical ``kind:value`` key: digits only for card and phone numbers, lowercase for other kinds."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"
