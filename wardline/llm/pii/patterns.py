"""Regex detection of structured PII: email addresses, IP addresses, card and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _Pattern(NamedTuple):
    needs: re.Pattern
    shape: re.Pattern
    is_valid: Callable[[re.Match], object]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _are_valid_octets(octets: list[str]) -> bool:
    padded = (octet.lstrip("0").zfill(3) for octet in octets)
    return all(len(octet) == 3 and octet <= "255" for octet in padded)


# The ``rest`` group is optional so that a partial match still consumes its run of characters.
# Otherwise the search would restart at each character and take quadratic time on a long run.
_PATTERNS = {
    "email": _Pattern(
        re.compile("@"),
        re.compile(r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match["rest"],
    ),
    "ip": _Pattern(
        re.compile(r"\.[0-9]"),
        re.compile(r"[0-9]+(?P<rest>(?:\.[0-9]+){3})?"),
        lambda match: match["rest"] and _are_valid_octets(match[0].split(".")),
    ),
    "card": _Pattern(
        re.compile("[0-9]"),
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda match: 14 <= len(_extract_digits(match[0])) <= 19
        and passes_luhn(_extract_digits(match[0])),
    ),
    "phone": _Pattern(
        re.compile(r"\+"),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PATTERNS)


def is_plausible(kind: str, value: str) -> bool:
    """Check the Luhn checksum for cards and the octet range for IPs. Other kinds always pass."""
    if kind == "card":
        return passes_luhn(_extract_digits(value))
    return kind != "ip" or _are_valid_octets(re.findall("[0-9]+", value))


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by start, then kind."""
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if pattern.needs.search(text)
        for match in pattern.shape.finditer(text)
        if pattern.is_valid(match)
    ]
    return sorted(spans, key=lambda span: span.start)
