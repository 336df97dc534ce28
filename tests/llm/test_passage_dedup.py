import hashlib
import random

import pytest

from shelfline.llm import passage_dedup
from shelfline.llm.passage_dedup import remove_repeated_passages
from shelfline.llm.queries import repeated_passages
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    edge_case_documents,
    create_edge_case_df,
    generate_text,
    load_sample_texts,
)
from tests.support import data_dir


def brute_force_dedup(texts, length):
    """Return each document's original word count and the words remaining after deduplication."""
    first_doc_by_ngram, expected = {}, {}
    for doc_id in sorted(texts):
        words, removed_indices = texts[doc_id].encode().split(), set()
        for i in range(len(words) - length + 1):
            if (
                first_doc_by_ngram.setdefault(b" ".join(words[i : i + length]), doc_id)
                < doc_id
            ):
                removed_indices.update(range(i, i + length))
        expected[doc_id] = len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return expected


def assert_matches_brute_force(result_df, texts, length):
    """Assert that the kept words match brute force and the reported repeats are true matches covering all removed words."""
    results = collect_by_doc_id(result_df)
    words = {doc_id: text.encode().split() for doc_id, text in texts.items()}
    actual = {
        doc_id: (row.n_words, row.text.encode().split())
        for doc_id, row in results.items()
    }
    assert actual == brute_force_dedup(texts, length)
    for doc_id, row in results.items():
        assert (
            len({i for start, end, *_ in row.repeats for i in range(start, end)})
            == row.n_removed
        )
        for start, end, source_id, source_start in row.repeats:
            assert source_id < doc_id and end - start >= length
            assert (
                words[doc_id][start:end]
                == words[source_id][source_start : source_start + end - start]
            )
    return results


def generate_overlapping_texts(seed, count):
    """Generate texts by concatenating randomly trimmed copies of a few passages, some of them periodic."""
    rng = random.Random(seed)
    passages = [
        generate_text(i, rng.choice([9, 30, 200])).split() for i in range(5)
    ] + [["a"] * 40, ["a", "é"] * 30]

    def sample_fragment():
        words = rng.choice(passages)
        return rng.choice([" ", "\n"]).join(
            words[rng.randrange(8) : len(words) - rng.randrange(8)]
        )

    doc_ids = rng.sample(range(-99, 999), count)
    return {
        doc_id: " ".join(sample_fragment() for _ in range(rng.randint(0, 5)))
        for doc_id in doc_ids
    }


@pytest.mark.parametrize(
    "length, seed_length", [(50, None), (12, None), (12, 1), (12, 12), (1, None)]
)
def test_matches_brute_force_regardless_of_seed_length(spark, length, seed_length):
    texts = generate_overlapping_texts(length, 80)
    assert_matches_brute_force(
        remove_repeated_passages(
            create_documents_df(spark, texts.items()), length, seed_length
        ),
        texts,
        length,
    )


def test_handles_frequent_anchors_from_small_vocabulary(spark):
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(rng.choices("01", k=rng.randint(10, 300)))
        for doc_id in range(60)
    }
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, texts.items()), 16),
        texts,
        16,
    )


def test_hash_collisions_do_not_cause_false_positives(spark):
    texts = {doc_id: generate_text(doc_id % 4, 5) for doc_id in range(7)}
    assert_matches_brute_force(
        remove_repeated_passages(
            create_documents_df(spark, texts.items()), 4, hash_bits=2
        ),
        texts,
        4,
    )


def test_detects_passage_whose_anchor_first_occurs_in_different_context(spark):
    passage = generate_text(1, 50)
    texts = {1: f"{passage}!", 2: f"!{passage}", 3: passage, 4: passage}
    results = assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, texts.items())), texts, 50
    )
    assert [results[doc_id].repeats for doc_id in (1, 2, 3, 4)] == [
        [],
        [],
        [],
        [(0, 50, 3, 0)],
    ]


def test_min_length_case_sensitivity_whitespace_and_long_duplicates(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(3, 30_000)
    texts = {
        1: f"< {passage} > {passage}",
        2: f"Title\n\n{passage}\n the\tend",
        3: passage.upper(),
        4: generate_text(1, 49),
    }
    texts |= {
        5: long_text,
        6: "new " + " ".join(long_text.split()[1000:21_000]),
        7: "ha " * 20_000,
        8: "ha " * 9000,
    }
    results = assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, texts.items())), texts, 50
    )
    assert [results[doc_id].n_removed for doc_id in (1, 3, 4, 5, 7, 8)] == [
        0,
        0,
        0,
        0,
        0,
        9000,
    ]
    assert results[2].text == "Title\n\nthe\tend"
    assert results[6].repeats == [(1, 20_001, 5, 1000)]


def test_seed_count_scales_linearly_with_duplicates(spark, monkeypatch):
    seed_counts = []
    original_find_seeds = passage_dedup._find_seeds

    def find_seeds_spy(*args):
        seeds_df = original_find_seeds(*args)
        seed_counts.append(seeds_df.count())
        return seeds_df

    monkeypatch.setattr(passage_dedup, "_find_seeds", find_seeds_spy)
    texts = {
        doc_id: f"{generate_text(doc_id + 1, 20)} {generate_text(0, 60)} {doc_id}"
        for doc_id in range(1500)
    }
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, texts.items())), texts, 50
    )
    assert sum(seed_counts) < 3 * len(texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_matches_brute_force(
        remove_repeated_passages(create_edge_case_df(spark)), edge_case_documents(), 50
    )
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark):
    expected = {
        doc_id: (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(b" ".join(kept_words)).hexdigest(),
            len(kept_words) < n_words,
        )
        for doc_id, (n_words, kept_words) in brute_force_dedup(
            load_sample_texts("sf0.01"), 50
        ).items()
    }
    assert collect_by_doc_id(repeated_passages(spark, data_dir("sf0.01"))) == expected
