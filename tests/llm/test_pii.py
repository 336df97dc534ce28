"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import time

import pytest

from shelfline.llm.pii import (
    PII_KINDS,
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from shelfline.llm.queries import BASE_PII_TYPES, personal_data
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    load_sample_texts,
)
from tests.support import data_dir, collect_sorted_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_parsers_match_reference_regexes_on_random_text():
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "%",
        "1",
        "0",
        "25",
        "256",
        "007",
        "1.2",
        "é",
    ]
    fragments += ["😀", "٣", "4111 1111 1111 1111", "12345", "+49 30", "9.9.9"]
    rng, seen_kinds = random.Random(1), set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        expected = find_pii_spans(text)
        assert find_spans(text) == expected, text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(BASE_PII_TYPES)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1.2.3.400.5.6.7", []),
        ("1.2.3.4.5.6.7.8", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        ("0" * 5000 + "1.2.3.4", [("ip", "0" * 5000 + "1.2.3.4")]),
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("9 4111 1111 1111 1111", []),
        ("see ftp://kim:hunter2@files/x.", [("url", "ftp://kim:hunter2@files/x")]),
        (
            "HTTPS://example.org/in?User=kim&x=1, then",
            [("url", "HTTPS://example.org/in?User=kim&x=1")],
        ),
        ("see https://example.org/licenses?page=2", []),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 THANKS",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        (
            "Account no. 00-123456, SSN: 000-12-3456",
            [("account", "00-123456"), ("account", "000-12-3456")],
        ),
        ("on account of 1234567 ants; accounts 1234567", []),
        (
            'API_KEY = "made-up-key"; password: made4test',
            [("secret", "made-up-key"), ("secret", "made4test")],
        ),
        ("the secret: perseverance", []),
        ("İ apiKey=abcd1234efgh", [("secret", "abcd1234efgh")]),
        (
            "account 1234 5678 90 and AccountNo: 12345678",
            [("account", "1234 5678 90"), ("account", "12345678")],
        ),
        (
            "Bearer made.up-token_01234. The bearer responsibilities-in-full",
            [("bearer", "made.up-token_01234")],
        ),
        (
            "from [2001:db8::8a2e:7334] or 2001:DB8::1.",
            [("ipv6", "2001:db8::8a2e:7334"), ("ipv6", "2001:DB8::1")],
        ),
        ("at 12:30:45, std::vector, x[1::2], 00:1a:2b:3c:4d:5e", []),
    ],
    ids=lambda value: value[:24] if isinstance(value, str) else "",
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_spans(text)
    ] == expected


def test_detects_max_length_iban_unless_followed_by_extra_digits():
    account = "9876543210" * 3
    iban = f"ZZ{98 - int(account + '353500') % 97:02}{account}"
    text = "IBAN " + " ".join(iban[i : i + 4] for i in range(0, len(iban), 4))
    assert find_spans(text) == [("iban", 5, len(text))]
    assert find_spans(text + "0") == find_spans(text + "000") == []


@pytest.mark.parametrize(
    "anchor",
    ["IBAN", "a@", "+1", "1.", "http://", "token=", "SSN:", "SSN#1-", "ACCT-", "1:"],
)
def test_repeated_anchors_do_not_cause_quadratic_scan(anchor):
    start_time = time.process_time()
    find_spans(anchor * 20_000)
    assert time.process_time() - start_time < 5


def test_redaction_covers_overlapping_spans(spark):
    docs_df = create_documents_df(
        spark, [(1, "😀 root@10.0.0.1 or +1 (555) 010-0199!"), (2, None)]
    )
    assert collect_sorted_rows(redact_personal_data(docs_df), "doc_id", "text") == [
        (1, "😀 <email><ip> or <phone>!"),
        (2, ""),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    assert [
        row.spans for row in find_personal_data(create_edge_case_df(spark)).collect()
    ] == [[]] * len(edge_case_rows())
    assert find_personal_data(create_documents_df(spark, [])).count() == 0


def test_query_reports_base_pii_spans_for_every_document(spark):
    results = collect_by_doc_id(personal_data(spark, data_dir("sf0.01")))
    texts = load_sample_texts("sf0.01")
    assert results.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = find_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            results[doc_id].base_sha256
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert results[doc_id].spans.startswith(serialized_spans)
        assert results[doc_id][1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_PII_TYPES
        )
        kinds = [kind for kind, _, _ in find_spans(text)]
        assert [results[doc_id][f"n_{kind}"] for kind in PII_KINDS] == list(
            map(kinds.count, PII_KINDS)
        )
        assert (results[doc_id].n_spans, results[doc_id].has_personal_data) == (
            len(kinds),
            bool(kinds),
        )
