import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shelfline.llm.queries import repeated_substrings
from shelfline.llm.substring_dedup import ShardingConfig, remove_repeated_substrings
from shelfline.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    edge_case_documents,
    create_edge_case_df,
    generate_text,
    load_sample_texts,
)
from tests.support import data_dir, collect_sorted_rows


def brute_force_dedup(texts, length):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[offset : offset + length]
        for data in encoded.values()
        for offset in range(len(data) - length + 1)
    )
    expected = {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if counts[data[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return expected


def outcome(result_df):
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for doc_id, row in collect_by_doc_id(result_df).items()
    }


@pytest.mark.parametrize("depth", [1, 9, 30, 1000])
def test_suffix_array_is_sorted_and_lcp_array_is_correct(depth):
    rng = random.Random(depth)
    for _ in range(150):
        alphabet = rng.choice([b"a", b"ab", b"\x00\x01\xff", bytes(range(256))])
        text = bytes(rng.choices(alphabet, k=rng.randint(1, 70))) * rng.randint(
            1, 4
        ) + rng.choice([b"", b"\x00", b"z"])
        data = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(data, depth)
        prefixes = [text[offset : offset + depth] for offset in suffix_array]
        assert sorted(suffix_array) == list(range(len(text)))
        assert prefixes == sorted(prefixes)
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
        ]
        assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "length, sharding",
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(2, 4, 2000)),
        (3, ShardingConfig(3, 50, 500)),
    ],
)
def test_matches_brute_force_across_sharding_configs(spark, length, sharding):
    rng = random.Random(5)
    shared_fragments = [
        generate_text(seed, rng.randint(4, 25)) for seed in range(6)
    ] + ["a" * 70, "é" * 40, "abc" * 30]
    texts = {
        doc_id: "".join(
            rng.choice([fragment[rng.randrange(9) :], str(rng.random())])
            for fragment in rng.choices(shared_fragments, k=5)
        )
        for doc_id in range(70)
    }
    result_df = remove_repeated_substrings(
        create_documents_df(spark, texts.items()), length, sharding
    )
    assert outcome(result_df) == brute_force_dedup(texts, length)


def test_length_threshold_is_exact_and_matches_do_not_cross_document_boundaries(spark):
    repeated_text = generate_text(1, 200)[:400]
    split_text = generate_text(2, 200)[:400]
    long_text = generate_text(3, 16_000)
    texts = {
        1: f"<{repeated_text}>",
        2: f"[{repeated_text}]",
        3: split_text,
        4: split_text[:399],
        5: split_text[399:],
        6: "z" * 400,
        7: "y" * 401,
    }
    texts |= {
        8: long_text,
        9: "#" + long_text[30_000:70_000],
        10: "-=" * 20_000,
        11: " " * 9000,
    }
    actual = outcome(
        remove_repeated_substrings(
            create_documents_df(spark, texts.items()).coalesce(1)
        )
    )
    assert actual == brute_force_dedup(texts, 400)
    assert [actual[doc_id][1] for doc_id in (1, 3, 6, 7, 8)] == [
        [(1, 401)],
        [],
        [],
        [(0, 401)],
        [(30_000, 70_000)],
    ]


def test_partial_utf8_character_is_kept_in_bytes_and_replaced_in_text(spark):
    actual = collect_by_doc_id(
        remove_repeated_substrings(
            create_documents_df(spark, [(1, "abcé!"), (2, "abcè?")]), 4
        )
    )
    assert (actual[1].kept, actual[1].text) == (b"\xa9!", "�!")


def test_shorter_repeats_are_reported_but_not_removed(spark):
    short_repeat = generate_text(1, 200)[:250]
    long_repeat = generate_text(2, 200)[:420]
    texts = {
        1: f"<{short_repeat}>",
        2: f"[{short_repeat}]{long_repeat}",
        3: f"{long_repeat}!",
        4: generate_text(3, 200),
    }
    result_df = remove_repeated_substrings(
        create_documents_df(spark, texts.items()), report_length=200
    )
    assert outcome(result_df) == brute_force_dedup(texts, 400)
    assert collect_sorted_rows(result_df, "doc_id", "repeats") == [
        (1, [short_repeat]),
        (2, [short_repeat, long_repeat]),
        (3, [long_repeat]),
        (4, []),
    ]


@pytest.mark.parametrize("report_length", [None, 200])
def test_handles_edge_case_rows_and_empty_input(spark, report_length):
    result_df = remove_repeated_substrings(
        create_edge_case_df(spark), report_length=report_length
    )
    assert outcome(result_df) == brute_force_dedup(edge_case_documents(), 400)
    assert (
        remove_repeated_substrings(
            create_documents_df(spark, []), report_length=report_length
        ).count()
        == 0
    )


def test_query_matches_brute_force_on_sample_corpus(spark):
    texts, expected = load_sample_texts(), {}
    report_length_results = brute_force_dedup(texts, 200)
    for doc_id, (n_bytes, spans, kept_bytes) in brute_force_dedup(texts, 400).items():
        n_passages = sum(
            len(texts[doc_id].encode()[start:end].split()) > 50
            for start, end in report_length_results[doc_id][1]
        )
        n_removed_bytes = n_bytes - len(kept_bytes)
        expected[doc_id] = (
            *(
                doc_id,
                n_bytes,
                n_removed_bytes,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            ),
            *(
                n_passages,
                n_removed_bytes + n_passages > 0,
                n_removed_bytes / max(n_bytes, 1),
                kept_bytes.decode(errors="replace"),
            ),
        )
    assert (
        collect_by_doc_id(repeated_substrings(spark, data_dir("sf0.001"))) == expected
    )
