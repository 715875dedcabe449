"""Regex-based detection of structured PII: email addresses, IPv4 addresses, payment cards and phone numbers.

Each kind is matched independently using leftmost, non-overlapping matches, and matches that fail validation are
dropped. All searches run in linear time, even on text that is one long run of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Fast prefilter: every IP, card or phone match lies within one of these runs.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9+-]{6,}+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS_TABLE = str.maketrans("", "", " ().+-")


class Span(NamedTuple):
    """A PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all pattern matches, sorted by start offset and then in ``PATTERN_KINDS`` order."""
    spans = list(_find_emails(text))
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            matches = pattern.finditer(text, *numeric_run.span())
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: (span.start, PATTERN_KINDS.index(span.kind)))


def extract_digits(number: str) -> str:
    """Strip signs and separators from a number."""
    return number.translate(_STRIP_SEPARATORS_TABLE)


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards over the local part without overlapping the previous address."""
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(extract_digits(match)) <= 15
