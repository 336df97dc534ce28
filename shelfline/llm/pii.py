"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds anchors that may indicate PII: at-signs, digits, URL schemes and
keywords such as "IBAN". A deterministic parser for each kind then expands from the anchor to the
boundaries of the value and validates it. Text that is not near an anchor is never rescanned.

| kind | matching rule |
| --- | --- |
| email | letters, digits or ``._%+-``, an at-sign, and two or more dot-separated labels |
| ip | four dot-separated numbers of at most 255 |
| card | 13 to 19 digits, optionally separated by single spaces or hyphens, that pass the Luhn check |
| phone | a plus sign and 9 to 15 digits, optionally separated by spaces, dots, hyphens or parentheses |
| url | a URL containing a user name or an identifying query parameter |
| iban | the keyword "IBAN", then an international account number that passes the mod-97 check |
| account | a keyword such as "account no" or "SSN", then an identifier with 6 to 20 digits |
| secret | a keyword such as "password", then ``=`` or ``:`` and a value that is quoted or contains a digit |
| bearer | "Bearer", then an access token of at least 16 characters that contains a digit |
| ipv6 | a valid address with at least three groups and a digit, not adjacent to a letter or digit |

Candidates of the same kind are matched leftmost first and never overlap. A candidate that fails
validation is discarded entirely.
"""

from __future__ import annotations

import ipaddress
import string
from collections.abc import Callable, Collection
from functools import cache
from urllib.parse import parse_qs

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.batches import Columns, map_slices
from shelfline.llm.corpus import select_texts

SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int>>"

# Keywords that precede each kind of value, matched case-insensitively.
URL_SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "sftp://",
    "ssh://",
    "mysql://",
    "postgres://",
    "postgresql://",
)
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "customer id",
    "passport",
    "ssn",
    "social security",
    "tax id",
)
SECRET_KEYWORDS = (
    "api_key",
    "api-key",
    "apikey",
    "access_key",
    "secret_key",
    "secret",
    "password",
    "passwd",
    "token",
)
# Optional words between an account keyword and its number.
NUMBER_WORDS = ("number", "num", "no", "nr", "id")
# URL query parameters that hold personal identifiers or credentials.
PERSONAL_PARAMETERS = frozenset(
    (
        "user",
        "username",
        "email",
        "phone",
        "password",
        "token",
        "access_token",
        "api_key",
    )
)

DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_ALPHANUMERIC = _LETTERS | DIGITS
_UPPER_ALPHANUMERIC = DIGITS | set(string.ascii_uppercase)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = DIGITS | set(" ().-")
_UNQUOTED_CHARS = _ALPHANUMERIC | set(string.punctuation) - set("\"'<>`")
_TOKEN_CHARS = _ALPHANUMERIC | set("-._~+/=")
_IPV6_CHARS = frozenset(string.hexdigits + ":.")
# One more than the longest IBAN (34 characters and 8 spaces), so a truncated group fails the length check.
_IBAN_SCAN_LENGTH = 43

Span = tuple[str, int, int]
# A parser takes the text, the anchor's start and end, and the end of its previous candidate (``floor``).
# It returns the candidate as (start, end, is_valid).
Candidate = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], Candidate]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (kind, start, end) for every row.

    Spans are ordered by kind, as listed in ``PII_KINDS``, then by start. Offsets are in code points,
    and ends are exclusive. Rows are processed independently without a shuffle, so duplicate rows and
    rows with a null id each get a result. Null or empty text has no spans.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], [find_spans(text) for text in batch["text"].to_pylist()]

    return map_slices(select_texts(docs), scan_batch, f"doc_id bigint, {SPANS_SCHEMA}")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Return the output of :func:`find_personal_data` plus the redacted ``text``.

    Each span is replaced with a placeholder such as ``<email>``.
    """

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        spans = [find_spans(text) for text in texts]
        return batch["doc_id"], spans, list(map(_redact_spans, texts, spans))

    return map_slices(
        select_texts(docs), redact_batch, f"doc_id bigint, {SPANS_SCHEMA}, text string"
    )


def masks(text: str) -> list[tuple[int, int, str]]:
    """Return the ``(start, end, placeholder)`` replacements that :func:`redact_personal_data` applies to a text."""
    return [(start, end, f"<{kind}>") for kind, start, end in find_spans(text)]


def find_spans(text: str) -> list[Span]:
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in _DETECTORS}
    cursors = dict.fromkeys(_DETECTORS, 0)
    for last_index, (length, kinds) in _build_automaton().iter(
        text.encode().lower().decode()
    ):
        anchor_start = last_index + 1 - length
        for kind in kinds:
            if anchor_start >= cursors[kind]:
                start, cursors[kind], is_valid = _DETECTORS[kind][1](
                    text, anchor_start, last_index + 1, cursors[kind]
                )
                if is_valid:
                    spans_by_kind[kind].append((kind, start, cursors[kind]))
    return [span for spans in spans_by_kind.values() for span in spans]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _skip_chars(text: str, position: int, allowed: Collection[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_groups(
    text: str, position: int, allowed: frozenset[str], separators: str, most: int = 0
) -> tuple[int, list[str]]:
    """Scan groups of ``allowed`` characters delimited by single ``separators``.

    Returns the end offset and the groups. Stops after ``most`` groups; 0 means no limit.
    """
    groups, end = [], position
    while (group_end := _skip_chars(text, position, allowed)) > position:
        groups.append(text[position:group_end])
        end, position = group_end, group_end + 1
        if len(groups) == most or end == len(text) or text[end] not in separators:
            break
    return end, groups


def _parse_email(text: str, at_sign: int, after: int, floor: int) -> Candidate:
    start = at_sign
    while start > floor and text[start - 1] in _EMAIL_LOCAL_CHARS:
        start -= 1
    end, labels = _scan_groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    return (
        (start, end, True)
        if start < at_sign and len(labels) > 1
        else (at_sign, after, False)
    )


def _parse_ipv4(text: str, start: int, _after: int, _floor: int) -> Candidate:
    end, parts = _scan_groups(text, start, DIGITS, ".", most=4)
    if len(parts) < 4:
        return start, end, False
    octets = (part.lstrip("0") for part in parts)
    return start, end, all((len(octet), octet) <= (3, "255") for octet in octets)


def _parse_card(text: str, start: int, _after: int, _floor: int) -> Candidate:
    end, groups = _scan_groups(text, start, DIGITS, " -")
    digits = "".join(groups)
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return (
        start,
        end,
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0,
    )


def _parse_phone(text: str, plus: int, after: int, _floor: int) -> Candidate:
    number = text[plus : _skip_chars(text, after, _PHONE_CHARS)].rstrip(" ().-")
    return plus, plus + len(number), 9 <= _count_digits(number) <= 15


def _parse_url(text: str, start: int, after: int, _floor: int) -> Candidate:
    address = text[after : _skip_chars(text, after, _UNQUOTED_CHARS)].rstrip(
        ".,;:!?)]}"
    )
    location, _, query = address.partition("#")[0].partition("?")
    has_pii = "@" in location.partition("/")[0] or not PERSONAL_PARAMETERS.isdisjoint(
        parse_qs(query.lower())
    )
    return start, after + len(address), has_pii


def _parse_iban(text: str, cue: int, after: int, _floor: int) -> Candidate:
    start = _skip_chars(text, after, " :#")
    _, groups = _scan_groups(
        text[start : start + _IBAN_SCAN_LENGTH], 0, _UPPER_ALPHANUMERIC, " ", most=9
    )
    for n_groups in range(len(groups), 0, -1):
        iban = "".join(groups[:n_groups])
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return start, start + len(iban) + n_groups - 1, True
    return cue, after, False


def _parse_account(text: str, cue: int, after: int, _floor: int) -> Candidate:
    if text[cue - 1 : cue].isalpha():
        return cue, after, False
    start = _skip_chars(text, after, " .:#=_")
    if (
        text[start : (word_end := _skip_chars(text, start, _LETTERS))].lower()
        in NUMBER_WORDS
    ):
        start = _skip_chars(text, word_end, " .:#=")
    if start == after:
        return cue, after, False
    end, _ = _scan_groups(text, start, _UPPER_ALPHANUMERIC, "-")
    if _count_digits(text[start:end]) < 6:
        end, _ = _scan_groups(text, start, DIGITS, " ", most=20)
    return (
        (start, end, True)
        if 6 <= _count_digits(text[start:end]) <= 20
        else (cue, after, False)
    )


def _parse_secret(text: str, cue: int, after: int, _floor: int) -> Candidate:
    separator_index = _skip_chars(text, after, " \"'")
    if not text.startswith(("=", ":"), separator_index):
        return cue, after, False
    start = _skip_chars(text, separator_index + 1, " \"'")
    end = _skip_chars(text, start, _UNQUOTED_CHARS)
    is_quoted = text[start - 1] in "\"'" and text.startswith(text[start - 1], end)
    return (
        start,
        end,
        end - start >= 8 and (is_quoted or _count_digits(text[start:end]) > 0),
    )


def _parse_bearer_token(text: str, _cue: int, after: int, _floor: int) -> Candidate:
    token = text[after : _skip_chars(text, after, _TOKEN_CHARS)].rstrip(".")
    return after, after + len(token), len(token) >= 16 and _count_digits(token) > 0


def _parse_ipv6(text: str, colon: int, after: int, floor: int) -> Candidate:
    start = colon
    scan_end = _skip_chars(text, after, _IPV6_CHARS)
    while start > floor and text[start - 1] in string.hexdigits:
        start -= 1
    address = text[start:scan_end].rstrip(".")
    has_word_boundaries = not (
        text[start - 1 : start].isalnum() or text[scan_end : scan_end + 1].isalnum()
    )
    if not (
        has_word_boundaries
        and _count_digits(address)
        and len(address.replace(":", " ").split()) >= 3
    ):
        return start, scan_end, False
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return start, scan_end, False
    return start, start + len(address), True


def _count_digits(value: str) -> int:
    return sum(map(DIGITS.__contains__, value))


# Maps each PII kind to its anchors and parser. Entry order determines the order of the results.
_DETECTORS: dict[str, tuple[Collection[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (DIGITS, _parse_ipv4),
    "card": (DIGITS, _parse_card),
    "phone": ([f"+{digit}" for digit in DIGITS], _parse_phone),
    "url": (URL_SCHEMES, _parse_url),
    "iban": (["iban"], _parse_iban),
    "account": (ACCOUNT_KEYWORDS, _parse_account),
    "secret": (SECRET_KEYWORDS, _parse_secret),
    "bearer": (["bearer "], _parse_bearer_token),
    "ipv6": ([":"], _parse_ipv6),
}
PII_KINDS = tuple(_DETECTORS)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, _) in _DETECTORS.items():
        for anchor in anchors:
            _, kinds = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*kinds, kind)))
    automaton.make_automaton()
    return automaton
