"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PII_PREFILTER_PATTERN = "[0-9@]"

# The optional suffixes let a pattern consume an invalid candidate in one pass. Otherwise the search
# would retry from each of its characters, taking quadratic time and still finding nothing.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Identifier(NamedTuple):
    """A PII match, with code point offsets (``end`` is exclusive) and a normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return each type's leftmost matches that are valid, sorted by start, then ``PII_TYPES``."""
    identifiers = [
        Identifier(pii_type, *match.span(), value)
        for pii_type in PII_TYPES
        if pii_type != "email" or "@" in text
        for match in _PATTERNS[pii_type].finditer(text)
        if (value := _normalise_identifier(pii_type, match[0]))
    ]
    return sorted(identifiers, key=lambda identifier: identifier.start)


def _normalise_identifier(pii_type: str, raw_value: str) -> str | None:
    """Return the normalised form of a match, or None if it is not a valid identifier."""
    if pii_type == "email":
        return raw_value.lower() if "@" in raw_value else None
    if pii_type == "ip":
        parts = [part.lstrip("0") or "0" for part in raw_value.split(".")]
        is_valid = len(parts) == 4 and all(
            len(part) <= 3 and int(part) <= 255 for part in parts
        )
        return ".".join(parts) if is_valid else None
    digits = re.sub("[^0-9]", "", raw_value)
    if pii_type == "card":
        return digits if 12 <= len(digits) <= 19 and _passes_luhn(digits) else None
    return digits if 9 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
