import hashlib
import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import periodic_runs
from shelfline.llm.periodic_runs import collapse_periodic_runs, find_runs
from shelfline.llm.queries import periodic_run_report
from shelfline.llm.suffix_tree import SuffixTree
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_runs(words, min_length):
    """Find runs by trying every period in ascending order, assigning each span its smallest period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for span in np.column_stack([starts, lengths])[
            lengths >= max(min_length, 2 * period)
        ].tolist():
            period_by_span.setdefault(tuple(span), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def brute_force_report(doc_id, words):
    runs = brute_force_runs(words, 12)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    digests = (
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(collapsed_text).hexdigest(),
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *digests,
        len(words),
        len(dropped_indices),
    )


def generate_periodic_words(rng):
    """Generate a word sequence with nested repetitions from a small vocabulary."""
    words = []
    for _ in range(rng.randint(0, 6)):
        words += rng.choices(
            ["a", "b", "A", "é", "a\xa0b"][: rng.randint(1, 5)], k=rng.randint(1, 7)
        )
        words += (words[-rng.randint(1, len(words)) :] * 4)[: rng.randint(0, 30)]
    return words


def test_suffix_tree_sorts_suffixes_and_computes_longest_common_prefixes():
    rng = random.Random(1)
    for _ in range(200):
        symbols = rng.choices(
            range(1, rng.choice([2, 3, 4, 30])), k=rng.randint(0, 12)
        ) * rng.randint(1, 3)
        tree = SuffixTree(symbols)
        positions = range(len(symbols) + 1)
        assert np.argsort(tree.suffix_order).tolist() == sorted(
            positions, key=lambda i: symbols[i:]
        )
        left_starts, right_starts = np.nonzero(~np.eye(len(positions), dtype=bool))
        expected = [
            len(os.path.commonprefix([symbols[i:], symbols[j:]]))
            for i, j in zip(left_starts, right_starts)
        ]
        assert tree.common_prefixes(left_starts, right_starts).tolist() == expected


def test_find_runs_matches_brute_force_on_all_short_binary_sequences():
    for size in range(11):
        for words in product("ab", repeat=size):
            assert find_runs(words) == brute_force_runs(words, 2)


def test_fibonacci_word_has_known_run_count():
    words = ["a", "ab"]
    while len(words[-1]) < 600:
        words.append(words[-1] + words[-2])
    runs = find_runs(words[-1])
    assert len(runs) == 2 * len(words[-3]) - 3
    assert runs == brute_force_runs(list(words[-1]), 2)


def test_report_matches_brute_force(spark):
    rng = random.Random(2)
    texts = {
        doc_id: rng.choice([" ", "\n", " \t\x0b"]).join(generate_periodic_words(rng))
        for doc_id in range(400)
    }
    expected = {
        doc_id: brute_force_report(doc_id, text.encode().split())
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(
            periodic_run_report(create_documents_df(spark, texts.items()))
        )
        == expected
    )


@pytest.mark.parametrize("min_length", [2, 7, 12])
def test_prefilter_does_not_change_results(spark, min_length):
    rng = random.Random(min_length)
    docs_df = create_documents_df(
        spark,
        enumerate(" ".join(generate_periodic_words(rng)[:16]) for _ in range(400)),
    )
    with_prefilter, without_prefilter = (
        collect_by_doc_id(collapse_periodic_runs(docs_df, min_length, prefilter))
        for prefilter in (True, False)
    )
    assert with_prefilter == without_prefilter
    assert any(row.runs for row in with_prefilter.values()) and not all(
        row.runs for row in with_prefilter.values()
    )


@pytest.mark.parametrize("min_length", [2, 7, 12])
def test_per_segment_suffix_trees_find_all_runs(spark, min_length):
    rng = random.Random(min_length)
    texts = [
        [
            word
            for part in range(rng.randint(0, 3))
            for word in (*generate_periodic_words(rng), f"w{part}")
        ]
        for _ in range(300)
    ]
    texts += [generate_periodic_words(rng) for _ in range(100)]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    results = collect_by_doc_id(
        collapse_periodic_runs(docs_df, min_length, screen=False, tree_words=0)
    )
    assert [results[doc_id].runs for doc_id in range(400)] == [
        brute_force_runs(words, min_length) for words in texts
    ]


def test_large_text_builds_suffix_trees_only_for_periodic_segments(monkeypatch):
    tree_sizes = []
    monkeypatch.setattr(
        periodic_runs,
        "SuffixTree",
        lambda symbols: tree_sizes.append(len(symbols)) or SuffixTree(symbols),
    )
    words = list(map(str, range(1_000_000)))
    words[700_000:700_000] = ["to", "and", "fro"] * 10
    batch = pa.record_batch({"doc_id": [1], "text": [" ".join(words)]})
    _, _, runs, dropped_counts, _ = periodic_runs._collapse_batch(
        12, True, periodic_runs.TREE_WORDS, batch
    )
    assert (runs, dropped_counts, tree_sizes) == ([[(700_000, 30, 3)]], [27], [30, 30])


def test_thresholds_tie_breaking_and_whitespace(spark):
    texts = {
        1: "no " * 11,
        2: "Title\n\n" + "no " * 12 + "\nthe\tend ",
        3: "a b c d e f g " * 2,
        4: "a b c d e f g a b c d e f",
        5: "x y " * 6 + "stop " + "z " * 12,
    }
    docs_df = create_documents_df(spark, texts.items())
    results = collect_by_doc_id(collapse_periodic_runs(docs_df))
    assert [results[doc_id].runs for doc_id in (1, 2, 3, 4)] == [
        [],
        [(1, 12, 1)],
        [(0, 14, 7)],
        [],
    ]
    assert (results[1].text, results[2].text, results[2].n_dropped) == (
        texts[1],
        "Title\n\nno the\tend ",
        11,
    )
    assert collect_by_doc_id(periodic_run_report(docs_df))[5][1:6] == (
        2,
        0,
        12,
        2,
        6000,
    )
    assert "Exchange" not in get_physical_plan(periodic_run_report(docs_df))


def test_collapses_very_long_runs(spark):
    results = collect_by_doc_id(
        collapse_periodic_runs(
            create_documents_df(
                spark, [(1, "ha " * 200_000), (2, (generate_text(1, 40_000) + " ") * 3)]
            )
        )
    )
    assert (results[1].runs, results[1].text) == ([(0, 200_000, 1)], "ha ")
    assert (results[2].runs, results[2].n_dropped) == ([(0, 120_000, 40_000)], 80_000)


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = [
        brute_force_report(doc_id, (text or "").encode().split())
        for doc_id, text in edge_case_rows()
    ]
    assert sorted(
        collect_sorted_rows(periodic_run_report(create_edge_case_df(spark))), key=str
    ) == sorted(expected, key=str)
    assert collect_sorted_rows(
        collapse_periodic_runs(create_documents_df(spark, [(1, None)]))
    ) == [(1, 0, [], 0, "")]
    assert periodic_run_report(create_documents_df(spark, [])).count() == 0
