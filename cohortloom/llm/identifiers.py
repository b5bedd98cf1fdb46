"""Detect structured identifiers and candidate identifiers in a single text.

Every scan runs in time linear in the text length, regardless of content.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

SECRET = "secret"

_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AFTER_GAP = re.compile(rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_OR_AT = re.compile(r"[0-9@]")
_DIGIT_RUN = re.compile(r"[0-9]+")
_TOKEN = re.compile(r"[A-Za-z0-9]++(?:[._+@/-][A-Za-z0-9]++)*+")
_GROUP_GAP = re.compile(r"(?:\)\.(?! )|[ \u00a0\u202f()/-])++")
_BRACKET = re.compile(r"[()]")
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_LEADING_LETTERS = re.compile(r"[A-Za-z]{2,4}")

_CONTEXT_CHARS = 48
_MIN_SECRET_CHARS = 16
_MIN_SECRET_DIGIT_RUNS = 3


class Mention(NamedTuple):
    """A half-open span of code points. ``kind`` is None for an unclassified candidate."""

    kind: str | None
    start: int
    end: int


def _find_emails(text: str) -> Iterator[re.Match]:
    """Find emails, trying only where one can start: after the previous match or a delimiter."""
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, pos) or _EMAIL_AFTER_GAP.search(text, pos):
        yield match
        pos = match.end()


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = "".join(_DIGIT_RUN.findall(value))[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (doubled_sum + sum(map(int, digits[::2]))) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(len, _DIGIT_RUN.findall(value))) <= 15


_STRUCTURED_MATCHERS: dict[
    str, tuple[Callable[[str], Iterator[re.Match]], Callable[[str], bool]]
] = {
    "email": (_find_emails, bool),
    "ip": (_IP.finditer, _is_ip),
    "card": (_CARD.finditer, _is_card),
    "phone": (_PHONE.finditer, _is_phone),
}
STRUCTURED_KINDS = tuple(_STRUCTURED_MATCHERS)


def find_mentions(text: str) -> list[Mention]:
    """Return structured identifiers, followed by all other tokens containing a digit or ``@``.

    Each structured kind is matched independently, left to right, and a match that fails validation
    is discarded entirely. Other tokens that are long mixes of letters and digits count as secrets.
    The rest are candidates, returned individually and also as groups where they are separated
    only by spaces, parentheses, dashes or slashes.
    """
    if not _DIGIT_OR_AT.search(text):
        return []
    structured = [
        Mention(kind, *match.span())
        for kind, (find, is_valid) in _STRUCTURED_MATCHERS.items()
        for match in find(text)
        if is_valid(match[0])
    ]
    matched_spans = sorted((mention.start, mention.end) for mention in structured)
    running_max_end = list(
        accumulate((end for _, end in matched_spans), max, initial=0)
    )
    unstructured = [
        Mention(SECRET if _looks_like_secret(token[0]) else None, *token.span())
        for token in _candidate_tokens(text)
        if running_max_end[bisect_left(matched_spans, (token.end(),))] <= token.start()
    ]
    return structured + unstructured + list(_group_candidates(text, unstructured))


def find_occurrences(text: str, values: Iterable[str]) -> Iterator[Mention]:
    """Yield every occurrence of the given values that is not part of a longer word or number."""
    for value in values:
        start = -1
        while (start := text.find(value, start + 1)) >= 0:
            if not _splits_word(text, start) and not _splits_word(
                text, start + len(value)
            ):
                yield Mention(None, start, start + len(value))


def _splits_word(text: str, pos: int) -> bool:
    """Check if ``pos`` is mid-word. Caseless scripts may omit spaces, so they can split anywhere."""
    adjacent_chars = text[pos - 1 : pos + 1]
    return 0 < pos < len(text) and all(
        c.isdigit() or c.islower() or c.isupper() for c in adjacent_chars
    )


def _group_candidates(text: str, tokens: list[Mention]) -> Iterator[Mention]:
    """Merge each run of candidates into a span that includes its parentheses and plus sign.

    Spans identical to a single token are skipped.
    """
    runs: list[list[Mention]] = []
    for token in (token for token in tokens if token.kind is None):
        if not runs or not _GROUP_GAP.fullmatch(text, runs[-1][-1].end, token.start):
            runs.append([])
        runs[-1].append(token)
    for run in runs:
        start, end = run[0].start, run[-1].end
        brackets = _BRACKET.findall(text, start, end)
        if brackets[:1] == [")"] and text.endswith(("(", "(+"), 0, start):
            start = text.rfind("(", 0, start)
        if brackets[-1:] == ["("] and text.startswith(")", end):
            end += 1
        if text.endswith("+", 0, start):
            start -= 1
        if (merged := Mention(None, start, end)) != run[0]:
            yield merged


def _candidate_tokens(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _DIGIT_OR_AT.search(text, end):
        start = max(text.rfind(" ", end, match.start()), end)
        end = text.find(" ", match.start()) % (len(text) + 1)
        for token in _TOKEN.finditer(text, start, end):
            if _DIGIT_OR_AT.search(token[0]):
                yield token


def _looks_like_secret(token: str) -> bool:
    is_long_alnum = len(token) >= _MIN_SECRET_CHARS and token.isalnum()
    return is_long_alnum and len(_DIGIT_RUN.findall(token)) >= _MIN_SECRET_DIGIT_RUNS


def lexical_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the context patterns of a mention, with ``<>`` as its placeholder.

    Patterns cover the preceding one to three tokens, the following one or two, one on each side,
    and the mention's leading letters combined with its length.
    """
    before = _tokenize_context(
        text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    )
    after = _tokenize_context(text[end : end + _CONTEXT_CHARS].partition("\n")[0])
    patterns = [
        " ".join([*before[len(before) - left :], "<>", *after[:right]])
        for left, right in ((1, 0), (2, 0), (3, 0), (0, 1), (0, 2), (1, 1))
        if left <= len(before) and right <= len(after)
    ]
    if prefix := _LEADING_LETTERS.match(text, start, end):
        patterns.append(f"<{prefix[0]} {end - start}>")
    return patterns


def _tokenize_context(text: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(_DIGIT_RUN.sub("0", text.lower()))
