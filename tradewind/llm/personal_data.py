"""Detect and mask personal data (PII) with anchor matching and per-kind parsers.

A single Aho-Corasick pass finds anchors, the substrings a match must contain: at-signs, digits, URL schemes and
keywords. At each anchor, a parser expands to the boundaries of the candidate and validates it. Parsers never rescan
consumed text, so spans of the same kind are leftmost matches and do not overlap.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tradewind.llm.frames import Texts, make_text_udf, with_struct_fields

COMMON_KINDS = ["email", "ip", "card", "phone"]
KINDS = [
    *COMMON_KINDS,
    "spelled_email",
    "ipv6",
    "local_phone",
    "login",
    "account",
    "secret",
    "address",
]


class _ParseResult(NamedTuple):
    """The span a parser consumed around its anchor, and whether it passed validation."""

    start: int
    end: int
    is_valid: bool = True


# Parser arguments: the text, the anchor's start and end offsets, and the first unconsumed offset.
_Parser = Callable[[str, int, int, int], _ParseResult | None]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `spans` (`kind`, `start`, `end`) and `masked_text`, with each span replaced by a tag such as `<EMAIL>`.

    Offsets are in code points and end-exclusive. Spans are sorted in `KINDS` order, then by start. Spans of different
    kinds may overlap and are then masked together. Null text yields no spans and a null `masked_text`. Each row is
    scanned independently.
    """
    result_schema = (
        "spans array<struct<kind: string, start: int, end: int>>, masked_text string"
    )
    scanned_df = with_struct_fields(
        docs, make_text_udf(_scan_texts, result_schema)("text")
    )
    return scanned_df.withColumn("masked_text", coalesce("masked_text", "text"))


_DIGITS = frozenset(string.digits)
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_AND_COLON = frozenset(string.hexdigits + ":")

# Patterns for the text following an anchor. Each is matched at a single position only.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
    re.IGNORECASE | re.ASCII,
)
_IPV4_TAIL = re.compile(r"(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_DIGITS = re.compile(r"[ ().0-9-]+[0-9]")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_USER_AND_PASSWORD = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@\w)")
_LABEL_SUFFIX = r"(?i:[ _]?(?:number|no\.?|#))?[ :=#]{1,4}"
_LOCAL_NUMBER = re.compile(rf"\.?{_LABEL_SUFFIX}(\(?[0-9][ ().0-9-]{{5,22}}[0-9])\b")
_ACCOUNT_NUMBER = re.compile(rf"{_LABEL_SUFFIX}([0-9](?:-?[0-9]){{7,19}})\b")
_IBAN = re.compile(
    rf"{_LABEL_SUFFIX}([A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b"
)
_SOCIAL_SECURITY = re.compile(
    rf"{_LABEL_SUFFIX}((?!000|666|9)[0-9]{{3}}([ -]?)(?!00)[0-9]{{2}}\2(?!0000)[0-9]{{4}})\b"
)
_ASSIGNED_VALUE = re.compile(r"""["']? {0,3}[:=] {0,3}["']?([^\s"',;]{8,}+)""")
_BEARER = re.compile(r" ([\w.~+/=-]{20,}+)")
_PREFIXED_KEY = re.compile(r"(?:AKIA[0-9A-Z]{16}|gh[pos]_[0-9A-Za-z]{36})\b")
_HOUSE_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]? (?:[A-Z][\w'.-]* ){0,3}[A-Z][\w'.-]*\Z"
)


def _find_run_start(
    text: str, end: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    """Return the start of the run of `allowed_chars` ending at `end`, scanning back no further than `floor`."""
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _has_phone_length(number: str) -> bool:
    return 7 <= len(_extract_digits(number)) <= 15


def _has_letters_and_digits(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


def _parse_email(text: str, at: int, after: int, floor: int) -> _ParseResult | None:
    start = _find_run_start(text, at, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, after)
    return _ParseResult(start, domain.end()) if domain and start < at else None


def _parse_spelled_email(
    text: str, at: int, after: int, floor: int
) -> _ParseResult | None:
    end = at - (text[at - 1 : at] == " ")
    start = _find_run_start(text, end, floor, _LOCAL_PART_CHARS)
    domain = _SPELLED_DOMAIN.match(text, after)
    return _ParseResult(start, domain.end()) if domain and start < end else None


def _parse_ipv4(text: str, dot: int, _: int, floor: int) -> _ParseResult | None:
    start = _find_run_start(text, dot, floor, _DIGITS)
    tail = _IPV4_TAIL.match(text, dot)
    if not tail or start == dot:
        return None
    octets = (octet.lstrip("0") for octet in text[start : tail.end()].split("."))
    return _ParseResult(
        start, tail.end(), all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def _parse_ipv6(text: str, colon: int, _: int, floor: int) -> _ParseResult:
    start = _find_run_start(text, colon, floor, _HEX_AND_COLON)
    end = _HEX_GROUPS.match(text, colon).end()
    is_delimited = not any(
        map(str.isalnum, text[start - 1 : start] + text[end : end + 1])
    )
    if not is_delimited or sum(map(bool, text[start:end].split(":"))) < 3:
        return _ParseResult(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return _ParseResult(start, end, False)
    return _ParseResult(start, end)


def _parse_card(text: str, start: int, *_: int) -> _ParseResult | None:
    if not (number := _GROUPED_DIGITS.match(text, start)):
        return None
    digits = _extract_digits(number[0])
    return _ParseResult(
        start, number.end(), 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone(text: str, plus: int, after: int, _: int) -> _ParseResult | None:
    tail = _PHONE_DIGITS.match(text, after)
    return tail and _ParseResult(
        plus, tail.end(), 9 <= len(_extract_digits(text[plus : tail.end()])) <= 15
    )


def _parse_login(text: str, _: int, after: int, __: int) -> _ParseResult | None:
    login = _USER_AND_PASSWORD.match(text, after)
    return login and _ParseResult(*login.span())


def _parse_prefixed_key(text: str, start: int, *_: int) -> _ParseResult | None:
    key = (
        None if text[start - 1 : start].isalnum() else _PREFIXED_KEY.match(text, start)
    )
    return key and _ParseResult(*key.span())


def _parse_address(text: str, space: int, end: int, floor: int) -> _ParseResult | None:
    match = (
        None
        if text[end : end + 1].isalnum()
        else _HOUSE_AND_STREET.search(text, max(floor, space - 80), space)
    )
    return match and _ParseResult(match.start(), end)


def _make_keyword_parser(
    value: re.Pattern, validator: Callable[[str], bool] = bool
) -> _Parser:
    """Build a parser for the value following a keyword, ignoring keywords that are the suffix of a longer word."""

    def parse(text: str, start: int, after: int, _: int) -> _ParseResult | None:
        match = None if text[start - 1 : start].isalpha() else value.match(text, after)
        return match and _ParseResult(*match.span(1), validator(match[1]))

    return parse


# Each rule is (kind, parser, lowercase anchors).
_RULES: list[tuple[str, _Parser, list[str]]] = [
    ("email", _parse_email, ["@"]),
    ("ip", _parse_ipv4, [f".{digit}" for digit in string.digits]),
    ("card", _parse_card, list(string.digits)),
    ("phone", _parse_phone, [f"+{digit}" for digit in string.digits]),
    ("spelled_email", _parse_spelled_email, ["[at]", "(at)"]),
    ("ipv6", _parse_ipv6, [f":{digit}" for digit in "0123456789abcdef:"]),
    (
        "local_phone",
        _make_keyword_parser(_LOCAL_NUMBER, _has_phone_length),
        ["tel", "telephone", "phone", "fax"],
    ),
    ("login", _parse_login, ["://"]),
    ("account", _make_keyword_parser(_IBAN, _passes_mod_97), ["iban"]),
    ("account", _make_keyword_parser(_SOCIAL_SECURITY), ["ssn", "social security"]),
    ("account", _make_keyword_parser(_ACCOUNT_NUMBER), ["account", "acct"]),
    (
        "secret",
        _make_keyword_parser(_ASSIGNED_VALUE, _has_letters_and_digits),
        ["token", "secret", "password", "passwd", "apikey", "key"],
    ),
    ("secret", _make_keyword_parser(_BEARER, _has_letters_and_digits), ["bearer"]),
    ("secret", _parse_prefixed_key, ["akia", "ghp_", "gho_", "ghs_"]),
    (
        "address",
        _parse_address,
        [
            " street",
            " st",
            " avenue",
            " ave",
            " road",
            " rd",
            " lane",
            " drive",
            " boulevard",
        ],
    ),
]


def _scan_texts(texts: Texts) -> Iterator[tuple]:
    automaton = ahocorasick.Automaton()
    for kind, parser, anchors in _RULES:
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), kind, parser))
    automaton.make_automaton()

    for raw_text in texts:
        text = raw_text.decode(errors="replace")
        consumed = defaultdict(int)
        spans = []
        for last_index, (length, kind, parser) in automaton.iter(
            raw_text.lower().decode(errors="replace")
        ):
            start = last_index + 1 - length
            if start >= consumed[kind] and (
                result := parser(text, start, last_index + 1, consumed[kind])
            ):
                consumed[kind] = result.end
                if result.is_valid:
                    spans.append((kind, result.start, result.end))
        yield sorted(spans, key=lambda span: KINDS.index(span[0])), (
            _mask_spans(text, spans) if spans else None
        )


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
