"""Rule-based PII detection using regular expressions and checksums."""

from __future__ import annotations

import re
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")

_NON_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span from ``start`` (inclusive) to ``end`` (exclusive), measured in code points."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return _NON_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN given as ASCII letters and digits. A valid IBAN has remainder 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = extract_digits(number)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


# Pattern and validator for each kind. A match only counts if its capture group matched. Where the group is optional,
# a run that fails to match it is consumed once, instead of being rescanned from each of its characters.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        bool,
    ),
    "ip": (re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _has_valid_octets),
    "card": (re.compile(r"[0-9]((?:[ -]?[0-9])+)"), _is_card),
    "phone": (
        re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
        lambda number: 8 <= len(extract_digits(number)) <= 15,
    ),
}


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by kind and start.

    A match that fails validation is not retried as a shorter match.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]


def match_base_kind(text: str) -> str | None:
    """Return the first kind whose pattern and validator accept the entire text, or None."""
    matches = (
        (kind, pattern.fullmatch(text), is_valid)
        for kind, (pattern, is_valid) in _RULES.items()
    )
    return next(
        (
            kind
            for kind, match, is_valid in matches
            if match and match[1] and is_valid(text)
        ),
        None,
    )
