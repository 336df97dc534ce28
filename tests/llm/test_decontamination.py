import random
import re
from functools import partial

import pytest

from shelfline.llm import phrase_index
from shelfline.llm.crosscheck import BENCHMARK_CONTAMINATION_SQL
from shelfline.llm.decontamination import (
    benchmark_overlap,
    benchmark_windows,
    find_contamination,
)
from shelfline.llm.phrase_index import PositionalIndex
from shelfline.llm.queries import benchmark_contamination
from shelfline.sources.folders import ScratchWorkspace
from tests.llm.support import (
    assert_matches_corpus_sql,
    collect_by_doc_id,
    create_documents_df,
    edge_case_documents,
    create_edge_case_df,
    generate_text,
)
from tests.support import data_dir


def words_of(text):
    return [
        word.decode()
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    ]


def brute_force_contamination(texts, items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    expected = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        expected[doc_id] = (
            doc_id,
            len(words),
            len(matched_positions),
            sorted(matched_item_ids - {None}),
            bool(matched_positions),
        )
    return expected


def outcome(result_df):
    return {doc_id: tuple(row) for doc_id, row in collect_by_doc_id(result_df).items()}


def generate_random_text(rng, max_words):
    words = rng.choices(
        ["a", "A", "b", "c7", "é", "É", "rare"],
        [8, 3, 8, 5, 2, 2, 1],
        k=rng.randint(0, max_words),
    )
    return "".join(word + rng.choice([" ", ", ", "\n", "_", "--"]) for word in words)


def brute_force_near_matches(texts, items, window, distance):
    tokenized_items = [
        (item_id, words_of(text)) for item_id, text in items if words_of(text)
    ]
    ngrams = [
        (item_id, item_words[start : start + window])
        for item_id, item_words in tokenized_items
        for start in range(max(len(item_words) - window + 1, 1))
    ]
    expected = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        matches = [
            (position, item_id)
            for position, word in enumerate(words)
            for item_id, ngram in ngrams
            if ngram[0] == word
            and set(ngram)
            <= set(words[max(position - distance, 0) : position + distance + 1])
        ]
        expected[doc_id] = len({position for position, _ in matches}), sorted(
            {item_id for _, item_id in matches}
        )
    return expected


@pytest.mark.parametrize("at_scale", [False, True])
def test_matches_brute_force_even_with_saturated_bloom_filter_and_no_broadcast(
    spark, monkeypatch, at_scale
):
    if at_scale:
        monkeypatch.setattr(
            phrase_index, "BloomFilter", partial(phrase_index.BloomFilter, words=1)
        )
        monkeypatch.setattr(phrase_index, "BROADCAST_BYTES", 0)
    rng = random.Random(3)
    texts = {doc_id: generate_random_text(rng, 40) for doc_id in range(80)}
    items = [
        *((item_id, "b " + generate_random_text(rng, 9)) for item_id in range(12)),
        (12, "RARE"),
        (13, "a unseen"),
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts.items()),
        create_documents_df(spark, items, "item_id"),
        window=4,
        distance=2,
    )
    expected_exact = brute_force_contamination(texts, items, window=4)
    expected_near = brute_force_near_matches(texts, items, 4, 2)
    assert outcome(result_df) == {
        doc_id: expected_exact[doc_id] + expected_near[doc_id] for doc_id in texts
    }


def test_reworded_item_is_near_match_but_not_exact_match(spark):
    item = "one two three four five six seven eight nine ten"
    reworded = "one three two four and five six seven, then eight nine ten"
    scattered = item[:-3] + "x x x x ten"
    texts = [(1, item), (2, reworded), (3, scattered)]
    actual = outcome(
        find_contamination(
            create_documents_df(spark, texts),
            create_documents_df(spark, [(7, item)], "item_id"),
            distance=12,
        )
    )
    assert [actual[doc_id][2:] for doc_id in (1, 2, 3)] == [
        (10, [7], True, 1, [7]),
        (0, [], False, 1, [7]),
        (0, [], False, 0, []),
    ]


def test_candidate_count_does_not_scale_with_queries_when_all_terms_are_frequent(
    spark, output
):
    rng = random.Random(5)
    texts = {
        doc_id: " ".join(rng.choices("0123456789", k=1000)) for doc_id in range(50)
    }
    items = [
        (item_id, " ".join(rng.choices("0123456789", k=100))) for item_id in range(100)
    ] + [(-1, texts[3][:39])]
    index = PositionalIndex(output).build(create_documents_df(spark, texts.items()))
    benchmark_df = create_documents_df(spark, items, "item_id")
    with ScratchWorkspace(spark, "test") as workspace:
        search = phrase_index._Search(
            index.postings(), benchmark_windows(benchmark_df, 10), None, workspace
        )
        assert search.survivors.count() < 3 * 50_000
    assert outcome(benchmark_overlap(index, benchmark_df)) == brute_force_contamination(
        texts, items
    )


def test_persisted_index_supports_phrase_and_proximity_queries(spark, output):
    rng = random.Random(4)
    texts = {doc_id: generate_random_text(rng, 30) for doc_id in range(40)}
    PositionalIndex(output).build(create_documents_df(spark, texts.items()))
    index = PositionalIndex(output)
    queries = [
        ("a", "rare", "b"),
        ("é", "É"),
        ("rare",),
        ("a", "a", "a", "b"),
        ("unseen", "a"),
    ]
    queries_df = spark.createDataFrame(
        [(words,) for words in [*queries, *queries, (), None]], "words array<string>"
    )
    doc_positions = [
        (doc_id, words_of(text), position)
        for doc_id, text in texts.items()
        for position in range(len(words_of(text)))
    ]

    def collect_matches(matches_df):
        return sorted(
            (tuple(row.words), row.doc_id, row.position) for row in matches_df.collect()
        )

    assert collect_matches(index.phrase_matches(queries_df)) == sorted(
        (query, doc_id, position)
        for query in queries
        for doc_id, words, position in doc_positions
        if tuple(words[position:][: len(query)]) == query
    )
    assert collect_matches(index.proximity_matches(queries_df, 2)) == sorted(
        (query, doc_id, position)
        for query in queries
        for doc_id, words, position in doc_positions
        if words[position] == query[0]
        and set(query) <= set(words[max(position - 2, 0) : position + 3])
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    long_text_suffix = " ".join(generate_text(4, 30_000).split()[-12:])
    items = [
        (1, None),
        (2, " ?! "),
        (3, long_text_suffix),
        (3, long_text_suffix),
        (None, generate_text(6, 10)),
    ]
    items += [(5, "中文"), (6, generate_text(8, 9) + " no")]
    actual = outcome(
        find_contamination(
            create_edge_case_df(spark), create_documents_df(spark, items, "item_id")
        )
    )
    assert actual == brute_force_contamination(edge_case_documents(), items)
    assert [actual[doc_id][2:4] for doc_id in (4, 6, 7, -8)] == [
        (12, [3]),
        (10, []),
        (0, []),
        (1, [5]),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    documents_df = create_documents_df(spark, [(1, "a b")])
    benchmark_df = create_documents_df(spark, [(1, "a b")], "item_id")
    assert outcome(find_contamination(documents_df, benchmark_df.limit(0))) == {
        1: (1, 2, 0, [], False)
    }
    assert find_contamination(documents_df.limit(0), benchmark_df).count() == 0


def test_contamination_query_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_matches_corpus_sql(
        benchmark_contamination(spark, folder), folder, BENCHMARK_CONTAMINATION_SQL
    )
