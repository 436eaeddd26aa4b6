"""Rule-based detection of fixed-format PII: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator

Span = tuple[str, int, int]

RULE_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds only skip start positions that cannot match, keeping matching linear on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]")


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's validated leftmost, non-overlapping matches, ordered by kind and start."""
    matches_by_kind = {"email": _find_emails(text) if "@" in text else ()}
    if any(digit in text for digit in "0123456789"):
        matches_by_kind["ip"] = (
            m for m in _IP.finditer(text) if all(map(_is_valid_octet, m[0].split(".")))
        )
        matches_by_kind["card"] = (
            m for m in _CARD.finditer(text) if _is_valid_card_number(_extract_digits(m))
        )
        matches_by_kind["phone"] = (
            m for m in _PHONE.finditer(text) if 8 <= len(_extract_digits(m)) <= 15
        )
    return [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def _find_emails(text: str) -> Iterator[re.Match]:
    pos = 0
    while match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos):
        yield match
        pos = match.end()


def _extract_digits(match: re.Match) -> str:
    return _NOT_DIGITS.sub("", match[0])


def _is_valid_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _is_valid_card_number(digits: str) -> bool:
    """Return whether the number has 16 to 19 digits and a valid Luhn checksum."""
    terms = (sum(divmod(int(d) << (i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return 16 <= len(digits) <= 19 and sum(terms) % 10 == 0
