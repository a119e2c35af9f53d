"""Regex patterns and validators for detecting structured PII."""

import re
from collections.abc import Callable
from typing import NamedTuple


class PiiPattern(NamedTuple):
    """A PII regex (``form``) and its validator (``check``). Invalid matches are dropped, not shortened.

    If ``form`` fails at the start of a ``run`` match, it fails at every position within it, so
    skipping the run keeps the search linear. As a prefilter, only texts that contain the
    substring ``needs`` are searched.
    """

    kind: str
    form: str
    run: str
    needs: str
    check: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(number: str) -> bool:
    digits = _extract_digits(number)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone_number(number: str) -> bool:
    return 8 <= len(_extract_digits(number)) <= 15


PATTERNS = (
    PiiPattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        run="[A-Za-z0-9._%+-]+",
        needs="@",
        check=bool,
    ),
    PiiPattern(
        "ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "[0-9]+", ".", _has_valid_octets
    ),
    PiiPattern("card", r"[0-9]([\x20-]?[0-9])+", "[0-9]", "", _is_valid_card_number),
    PiiPattern(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", "+", _is_valid_phone_number
    ),
)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each pattern's leftmost, non-overlapping valid matches."""
    if not any(character in text for character in "0123456789@"):
        return []
    return [
        (pattern.kind, *match.span())
        for pattern in PATTERNS
        if pattern.needs in text
        for match in re.finditer(f"({pattern.form})|{pattern.run}", text)
        if match[1] and pattern.check(match[1])
    ]
