"""Linear-time PII detection: email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Every identifier matches this pattern, so non-matching texts can be skipped in bulk.
PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]|[0-9](?:\.[0-9]+){3}|[0-9](?:[ ().-]*[0-9]){9}"
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """An identifier's kind and its ``[start, end)`` range in code points."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the spans of valid identifiers, ordered by start and then kind.

    Each kind's leftmost non-overlapping matches are validated; an invalid match is not searched
    again for a shorter one. Matches of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        valid_matches = (
            match for match in pattern.finditer(text) if is_valid(match[0])
        )
        spans += [Span(kind, *match.span()) for match in valid_matches]
    return sorted(spans, key=lambda span: span.start)


def canonicalise_identifier(text: str, span: Span) -> str:
    """Normalise an identifier to ``kind:value`` so that formatting variants compare equal."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def is_card(value: str) -> bool:
    """Return whether ``value`` has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from ``@``; a forward scan is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15
