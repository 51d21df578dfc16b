"""Detect candidate personal data (PII) in a text and extract the surrounding context.

Every search runs in linear time, even on texts with very long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

FORMAT_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# An identifier contains a digit or an at sign. It extends across word characters, inner
# punctuation and single spaces between digits.
_IDENTIFIER_SUFFIX = re.compile(r"[0-9@](?:[\w@.%+/-]|(?<=[0-9])\x20(?=[0-9]))*+")
_REVERSED_PREFIX = re.compile(r"[\w.%+/-]*")
_OUTER_PUNCTUATION = "._%+/-"

# Matches the assignment after a name. The value is either quoted or ends at whitespace.
_ASSIGNMENT = (
    r"""["'`]?[^\S\n]*+(?::=|=>|=++|:(?!:))[^\S\n]*+"""
    r"""(?:(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote)).)++)(?P=quote)"""
    r"""|["'`]*+(?P<bare>(?:\S|(?<=[0-9])\x20(?=[0-9]))++))"""
)
_CLOSING_PUNCTUATION = ".,;)]}\"'`"
_WITHIN_WORD = re.compile(r"(?<=\w)\w")

_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s\"'`]")
_CONTEXT_CHARS = 48


class Mention(NamedTuple):
    """A text span with code point offsets. ``kind`` is set only for recognised formats."""

    start: int
    end: int
    kind: str | None
    value: str
    patterns: list[str]
    assigned: bool


def find_mentions(
    text: str, names: tuple[str, ...] = (), search_values: Iterable[str] = ()
) -> list[Mention]:
    """Return well-formed emails, IP addresses, card and phone numbers, then other candidates.

    The other candidates are identifiers that overlap no well-formed match, values assigned to
    ``names``, and occurrences of ``search_values``. There is no limit on their length.
    """
    formatted = list(_find_formatted_spans(text))
    covered = bytearray(len(text))
    for start, end, _ in formatted:
        covered[start:end] = b"\1" * (end - start)
    assigned = set(_find_assigned_values(text, names))
    explicit_spans = assigned.union(_find_occurrences(text, search_values))
    spans = {(start, end) for start, end in explicit_spans if 0 in covered[start:end]}
    spans |= {
        (start, end)
        for start, end in _find_identifiers(text)
        if 1 not in covered[start:end]
    }
    unclassified = [(start, end, None) for start, end in sorted(spans)]
    return [
        Mention(
            start,
            end,
            kind,
            text[start:end],
            _extract_context_patterns(text, start, end),
            (start, end) in assigned,
        )
        for start, end, kind in formatted + unclassified
    ]


def _find_formatted_spans(text: str) -> Iterator[tuple[int, int, str]]:
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield start, cursor, "email"
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(text))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_DIGIT.findall(text)) <= 15


def _find_identifiers(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for suffix in _IDENTIFIER_SUFFIX.finditer(text):
        reversed_prefix = _REVERSED_PREFIX.match(text[cursor : suffix.start()][::-1])[0]
        start = suffix.start() - len(reversed_prefix.rstrip(_OUTER_PUNCTUATION))
        end = suffix.start() + len(suffix[0].rstrip(_OUTER_PUNCTUATION))
        cursor = suffix.end()
        if text[start:end].strip("@"):
            yield start, end


@cache
def _compile_assignment_pattern(names: tuple[str, ...]) -> re.Pattern:
    return re.compile(rf"(?<!\w)(?i:{'|'.join(map(re.escape, names))}){_ASSIGNMENT}")


def _find_assigned_values(
    text: str, names: tuple[str, ...]
) -> Iterator[tuple[int, int]]:
    for match in _compile_assignment_pattern(names).finditer(text) if names else ():
        if match["quoted"]:
            yield match.span("quoted")
        elif value := match["bare"].rstrip(_CLOSING_PUNCTUATION):
            yield match.start("bare"), match.start("bare") + len(value)


def _find_occurrences(text: str, values: Iterable[str]) -> Iterator[tuple[int, int]]:
    for value in values:
        start = -1
        while (start := text.find(value, start + 1)) >= 0:
            end = start + len(value)
            if not (_WITHIN_WORD.match(text, start) or _WITHIN_WORD.match(text, end)):
                yield start, end


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line context patterns: two tokens before it, and one on each side."""
    before = text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    left = _CONTEXT_TOKEN.findall(before.lower())
    right = _CONTEXT_TOKEN.findall(after.lower())
    ngrams = [[*left[-2:], "_"], [*left[-1:], "_", *right[:1]]]
    return [
        " ".join(ngram)
        for ngram in ngrams
        if len(ngram) == 3 and any(map(str.isalpha, ngram))
    ]
