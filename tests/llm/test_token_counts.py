import random
import sys

import pytest

from shelfline.llm.pii import redact_personal_data
from shelfline.llm.queries import RANKS_FILE, read_table, redaction_token_counts
from shelfline.llm.token_counts import apply_edits, count_tokens
from shelfline.llm.vocabulary import pre_tokens, get_vocabulary_path
from shelfline.sources.folders import materialise
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    generate_text,
    load_sample_texts,
    tiktoken_encoding,
    generate_edge_case_texts,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
)


def count_reference_tokens(text):
    return len(tiktoken_encoding(RANKS_FILE).encode_ordinary(text or ""))


def apply_test_edits(spark, trees_df, edits, **options):
    edits_df = spark.createDataFrame(
        edits, "doc_id bigint, start int, end int, replacement string"
    )
    return apply_edits(trees_df, edits_df, get_vocabulary_path(RANKS_FILE), **options)


def test_counts_match_reference_after_each_round_of_random_edits(spark):
    rng = random.Random(7)
    texts = dict(enumerate(generate_edge_case_texts(1, 300, pieces=120)))
    insertions = generate_edge_case_texts(2, 200, pieces=3)
    insertions += generate_edge_case_texts(3, 30, pieces=60)
    trees_df = count_tokens(
        create_documents_df(spark, texts.items()),
        get_vocabulary_path(RANKS_FILE),
        leaf_chars=4,
    )
    for _ in range(3):
        edits = []
        for doc_id, text in texts.items():
            start_offsets = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randint(0, 8))),
                reverse=True,
            )
            for max_end, start in zip([len(text), *start_offsets], start_offsets):
                end = min(start + rng.choice([0, 1, 2, 40]), max_end)
                replacement = rng.choice(insertions)
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        trees_df = materialise(
            apply_test_edits(spark, trees_df, edits, leaf_chars=4), "trees"
        )
        for doc_id, row in collect_by_doc_id(trees_df).items():
            assert (row.text, row.n_tokens) == (
                texts[doc_id],
                count_reference_tokens(texts[doc_id]),
            )
            for sums in (row.char_sums, row.token_sums):
                assert all(
                    sums[node] == sums[2 * node] + sums[2 * node + 1]
                    for node in range(1, len(sums) // 2)
                )


def test_pre_tokenizer_splits_alphanumerics_from_trailing_punctuation():
    alphanumeric = filter(str.isalnum, map(chr, range(sys.maxunicode + 1)))
    assert [
        character
        for character in alphanumeric
        if pre_tokens(character + ",。") != [character, ",。"]
    ] == []


@pytest.mark.parametrize("between_words", [" ", ",", "\t", "文。"])
def test_editing_long_text_retokenizes_only_nearby_characters(spark, between_words):
    text = generate_text(1, 30_000).replace(" ", between_words)
    trees_df = count_tokens(
        create_documents_df(spark, [(1, text)]), get_vocabulary_path(RANKS_FILE)
    )
    (row,) = apply_test_edits(spark, trees_df, [(1, 90_000, 90_003, "!")]).collect()
    assert (row.n_tokens_before, row.n_tokens) == (
        count_reference_tokens(text),
        count_reference_tokens(text[:90_000] + "!" + text[90_003:]),
    )
    assert 0 < row.n_recounted_chars < 600


def test_handles_overlapping_out_of_range_and_null_edits(spark):
    texts = [
        (1, "one two three"),
        (2, "one two"),
        (3, None),
        (4, "as it was"),
        (5, "all of it"),
    ]
    edits = [
        (1, 0, 5, "A"),
        (1, 2, 7, "B"),
        (1, 2, 7, "B"),
        (2, -5, 1, None),
        (2, 50, 60, "!"),
        (2, 4, 2, "+"),
    ]
    edits += [
        (3, 0, 0, "new"),
        (4, None, 2, "x"),
        (None, 0, 1, "x"),
        (99, 0, 1, "x"),
        (5, 0, 9, ""),
    ]
    result_df = apply_test_edits(
        spark,
        count_tokens(
            create_documents_df(spark, texts), get_vocabulary_path(RANKS_FILE)
        ),
        edits,
    )
    expected = [
        (1, "AB three", 2),
        (2, "ne +two!", 3),
        (3, "new", 1),
        (4, "as it was", 0),
        (5, "", 1),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_edits", "n_tokens") == [
        (*row, count_reference_tokens(row[1])) for row in expected
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = apply_test_edits(
        spark,
        count_tokens(create_edge_case_df(spark), get_vocabulary_path(RANKS_FILE)),
        [(6, 0, 0, "New. ")],
    )
    expected = [
        (doc_id, count_reference_tokens("New. " + text if doc_id == 6 else text))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(collect_sorted_rows(result_df, "doc_id", "n_tokens"), expected)
    assert (
        apply_test_edits(
            spark,
            count_tokens(
                create_documents_df(spark, []), get_vocabulary_path(RANKS_FILE)
            ),
            [],
        ).count()
        == 0
    )


def test_query_counts_tokens_before_and_after_redaction(spark):
    source_dir = data_dir("sf0.01")
    redacted = collect_by_doc_id(redact_personal_data(read_table(spark, source_dir)))
    actual = collect_sorted_rows(
        redaction_token_counts(spark, source_dir),
        "doc_id",
        "n_tokens",
        "n_tokens_redacted",
    )
    texts = load_sample_texts("sf0.01")
    expected = [
        (
            doc_id,
            count_reference_tokens(texts[doc_id]),
            count_reference_tokens(redacted[doc_id].text),
        )
        for doc_id in texts
    ]
    assert_same_rows(actual, expected)
    assert any(before != after for _, before, after in actual)


def test_query_redacts_each_row_independently_without_shuffle(spark, tmp_path):
    # The email address is synthetic test data.
    pii_text = "Write to kim.lee@example.org"
    redacted_text = "Write to <email>"
    clean_text = "Nothing to hide in this longer line"
    docs_df = create_documents_df(
        spark, [(None, pii_text), (1, pii_text), (1, clean_text), (2, None)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = redaction_token_counts(spark, str(tmp_path))
    expected = [
        (None, count_reference_tokens(redacted_text), 1),
        (1, count_reference_tokens(redacted_text), 1),
        (1, count_reference_tokens(clean_text), 0),
        (2, 0, 0),
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "n_tokens_redacted", "n_edits"),
        expected,
    )
    assert "Exchange" not in get_physical_plan(result_df)
