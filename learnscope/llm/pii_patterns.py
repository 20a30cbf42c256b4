"""Regex matching of standard PII formats, and validation of additional spans from a tagger."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

# The lookbehind is only an optimisation: it avoids retrying the match at every digit of a long run.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_SEPARATOR_PATTERN = re.compile(
    r" ?[\[(](at|dot|\.)[\])] ?| (at|dot) ", re.IGNORECASE
)
_GROUPED_DIGITS_PATTERN = re.compile(r"\(?\+?[0-9]+(?:[ ()./-]{1,3}[0-9]+)+")


def plain_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, in linear time."""
    spans = [("email", *span) for span in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        rules = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def is_valid_span(text: str, span: Span) -> bool:
    """Check that a span has no adjacent alphanumerics and is valid for its kind once deobfuscated."""
    kind, start, end = span
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return False
    value = _OBFUSCATED_SEPARATOR_PATTERN.sub(
        lambda match: "@" if "a" in match[0].lower() else ".", text[start:end]
    )
    if kind == "email":
        return list(_find_emails(value)) == [(0, len(value))]
    if kind == "ip":
        return bool(_IP_PATTERN.fullmatch(value)) and _is_ip(value)
    if not _GROUPED_DIGITS_PATTERN.fullmatch(value):
        return False
    if kind == "card":
        return _is_card(value)
    # Require ten digits: without a plus sign, nine grouped digits are too often just a large number.
    return _is_phone(value, least_digits=10) and not _IP_PATTERN.fullmatch(value)


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    weighted_digits = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of email addresses.

    Matches the domain first and then scans left, since almost any word could start a local part.
    """
    min_start = 0
    for domain_match in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain_match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain_match.start()
        if start < domain_match.start():
            min_start = domain_match.end()
            yield start, min_start


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(value: str, least_digits: int = 9) -> bool:
    return least_digits <= len(_extract_digits(value)) <= 15
