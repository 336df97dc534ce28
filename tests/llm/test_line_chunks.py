import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise, product

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfline.llm import line_chunks
from shelfline.llm.line_chunks import remove_repeated_chunks
from shelfline.llm.queries import repeated_line_chunks
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    edge_case_documents,
    create_edge_case_df,
    generate_text,
    load_sample_texts,
)
from tests.support import data_dir

SPARK_HASH_SEED = 42


def split_into_chunks(text):
    chunks, prev_hash = [[]], 0
    for line in text.split("\n") if text else []:
        line_hash = xxh64_intdigest(line.encode(), SPARK_HASH_SEED)
        rolling_hash = line_hash ^ (prev_hash << 1 | prev_hash >> 63) % 2**64
        chunks[-1].append(line)
        if (rolling_hash - (rolling_hash >> 63 << 64)) % 3 == 0:
            chunks.append([])
        prev_hash = line_hash
    return [tuple(chunk) for chunk in chunks if chunk]


def find_duplicate_lines(texts, get_spans, keep_first=True, min_lines=2):
    """Return, per document, the indices of the lines in duplicated ``(start, end)`` spans from ``get_spans``."""
    occurrences_by_content = defaultdict(list)
    duplicate_lines = defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        for start, end in sorted(get_spans(text)):
            if sum(bool(line.strip()) for line in lines[start:end]) >= min_lines:
                occurrences_by_content[tuple(lines[start:end])].append(
                    (doc_id, range(start, end))
                )
    for occurrences in occurrences_by_content.values():
        for doc_id, span in (
            occurrences[1:] if keep_first or len(occurrences) == 1 else occurrences
        ):
            duplicate_lines[doc_id].update(span)
    return duplicate_lines


def get_non_blank_line_indices(text):
    return [i for i, line in enumerate(text.split("\n")) if line.strip()]


def chunks_and_pairs(text):
    chunk_spans = pairwise(accumulate(map(len, split_into_chunks(text)), initial=0))
    return {
        *chunk_spans,
        *(
            (first, last + 1)
            for first, last in pairwise(get_non_blank_line_indices(text))
        ),
    }


def brute_force_dedup(texts, keep_first=True):
    duplicate_lines = find_duplicate_lines(texts, chunks_and_pairs, keep_first)
    expected = {}
    for doc_id, text in texts.items():
        lines = text.split("\n") if text else []
        kept_lines = [
            line for i, line in enumerate(lines) if i not in duplicate_lines[doc_id]
        ]
        expected[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return expected


def outcome(result_df):
    return {
        doc_id: (row.text, row.n_lines, row.n_removed_lines)
        for doc_id, row in collect_by_doc_id(result_df).items()
    }


def generate_repetitive_texts():
    rng = random.Random(2)
    lines = ["", " ", "é\r", *(generate_text(seed, 3) for seed in range(6))]
    return {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(0, 40)))
        for doc_id in range(60)
    }


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_brute_force(spark, keep_first):
    texts = generate_repetitive_texts()
    result_df = remove_repeated_chunks(
        create_documents_df(spark, texts.items()), keep_first=keep_first
    )
    assert outcome(result_df) == brute_force_dedup(texts, keep_first)


def test_fingerprint_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_fingerprint", lambda lines: F.lit(0))
    texts = generate_repetitive_texts()
    assert outcome(
        remove_repeated_chunks(create_documents_df(spark, texts.items()))
    ) == brute_force_dedup(texts)


def test_detects_duplicate_passage_at_any_line_offset(spark):
    passage = [generate_text(seed, 5) for seed in range(60)]
    texts = {
        offset: "\n".join([*(f"own {offset} {i}" for i in range(offset)), *passage])
        for offset in range(5)
    }
    results = collect_by_doc_id(
        remove_repeated_chunks(create_documents_df(spark, texts.items()))
    )
    assert results[0].text == texts[0]
    stable_chunk_lines = {
        line
        for chunk in split_into_chunks(texts[0])[2:]
        if len(chunk) > 1
        for line in chunk
    }
    assert len(stable_chunk_lines) > len(passage) / 2
    for offset in range(1, 5):
        assert stable_chunk_lines.isdisjoint(results[offset].text.split("\n"))
        assert results[offset].text.count("own ") == offset


def test_injected_passages_are_fully_removed_regardless_of_chunk_boundaries(spark):
    texts, expected = {}, {}
    for case, (size, _) in enumerate(product(range(2, 11), range(12))):
        passage = "\n".join(generate_text(100 * case + i, 30) for i in range(size))
        original_id, embedded_id, standalone_id = range(3 * case, 3 * case + 3)
        texts[original_id] = f"title {case}\n{passage}\nend {case}"
        texts[embedded_id] = f"above {case}\n{passage}\nbelow {case}"
        texts[standalone_id] = passage
        expected[original_id] = texts[original_id], 0, []
        expected[embedded_id] = f"above {case}\nbelow {case}", size, [(1, size)]
        expected[standalone_id] = "", size, [(0, size)]
    results = collect_by_doc_id(
        remove_repeated_chunks(create_documents_df(spark, texts.items()))
    )
    assert {
        doc_id: (row.text, row.n_removed_lines, row.removed)
        for doc_id, row in results.items()
    } == expected


@pytest.mark.parametrize("min_lines, keep_first", [(1, True), (2, True), (3, False)])
def test_non_blank_line_is_removed_iff_in_duplicate_passage(
    spark, min_lines, keep_first
):
    texts = generate_repetitive_texts()
    duplicate_lines = find_duplicate_lines(
        texts,
        lambda text: combinations(range(text.count("\n") + 2), 2),
        keep_first,
        min_lines,
    )
    results = collect_by_doc_id(
        remove_repeated_chunks(
            create_documents_df(spark, texts.items()),
            min_lines=min_lines,
            keep_first=keep_first,
        )
    )
    for doc_id, text in texts.items():
        removed_lines = {
            i
            for start, size in results[doc_id].removed
            for i in range(start, start + size)
        }
        assert (
            duplicate_lines[doc_id].intersection(get_non_blank_line_indices(text))
            <= removed_lines
            <= duplicate_lines[doc_id]
        )


def test_handles_document_with_many_lines(spark):
    texts = {1: "\n".join(str(i % 20_000) for i in range(50_000))}
    assert outcome(
        remove_repeated_chunks(create_documents_df(spark, texts.items()))
    ) == brute_force_dedup(texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    assert outcome(
        remove_repeated_chunks(create_edge_case_df(spark))
    ) == brute_force_dedup(edge_case_documents())
    assert remove_repeated_chunks(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark):
    assert outcome(
        repeated_line_chunks(spark, data_dir("sf0.001"))
    ) == brute_force_dedup(load_sample_texts())
