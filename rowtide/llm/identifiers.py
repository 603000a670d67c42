"""Rule-based PII detection using regular expressions and validators."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0


# A match that fails at the start of a run also fails at every later offset; (*SKIP) avoids rescanning long runs.
_KINDS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ipv4_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}
KINDS = tuple(_KINDS)

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by kind and start. Kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _KINDS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
