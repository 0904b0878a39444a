"""Regex detection of fixed-format PII: emails, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10


def extract_digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    return (
        16 <= len(extract_digits(match)) <= 19
        and luhn_checksum(extract_digits(match)) == 0
    )


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15


# Maps each kind to (a character that every match contains, pattern, validator).
# (*SKIP) avoids retrying inside a run that just failed to match, which would take quadratic time.
_RULES = {
    "email": (
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (".", regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": ("", regex.compile(r"[0-9](?:[ -]?[0-9]+)+"), _is_card),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost valid matches for each kind. Invalid matches are not retried."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _RULES.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
