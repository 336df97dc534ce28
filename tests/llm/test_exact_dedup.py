import hashlib
import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfline.llm import exact_dedup
from shelfline.llm.crosscheck import EXACT_DUPLICATES_SQL
from shelfline.llm.exact_dedup import DuplicateStream, exact_duplicates
from shelfline.llm.queries import exact_copies
from tests.llm.support import (
    assert_matches_corpus_sql,
    create_documents_df,
    create_edge_case_df,
)
from tests.support import assert_same_rows, data_dir, collect_sorted_rows

DECISION_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that appends rows to the landing directory and restarts the stream from the same checkpoint."""
    landing_dir = str(tmp_path / "landing place" / "documents")

    def append_and_run(*rows):
        create_documents_df(spark, rows).write.mode("append").parquet(landing_dir)
        return DuplicateStream(landing_dir, output).catch_up().decisions()

    return append_and_run


def test_state_persists_across_restarts_and_first_id_is_stable(deliver, output):
    first_df = deliver((5, "Some Text"), (6, "some text"), (7, "Été"))
    assert collect_sorted_rows(first_df, *DECISION_COLUMNS, "first_id") == [
        (5, 6, 2, False, 5),
        (6, 6, 2, True, 5),
        (7, 7, 1, True, 7),
    ]
    second_df = deliver(
        (1, "SOME TEXT"), (9, "some texT"), (8, "été"), (2, "some  text")
    )
    assert collect_sorted_rows(second_df, *DECISION_COLUMNS, "first_id") == [
        (1, 9, 4, False, 5),
        (2, 2, 1, True, 2),
        (5, 9, 4, False, 5),
        (6, 9, 4, False, 5),
        (7, 7, 1, True, 7),
        (8, 8, 1, True, 8),
        (9, 9, 4, True, 5),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in Path(output.path, "checkpoint", "offsets", "1").read_text()
    )


def test_hash_collisions_are_not_treated_as_duplicates(deliver, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: (F.length(text) % 3).cast("string")
    )
    deliver((1, "cat"), (2, "dog"))
    decisions_df = deliver((3, "DOG"), (4, "Cat"), (5, ""))
    assert collect_sorted_rows(decisions_df, "doc_id", "keep_id") == [
        (1, 4),
        (2, 3),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


@pytest.mark.parametrize("changed", [[], ["dog", "cat"]], ids=["emptied", "reordered"])
def test_match_against_modified_source_file_fails_until_file_is_restored(
    tmp_path, output, changed
):
    def write_parquet(file_name, first_id, texts):
        columns = [range(first_id, first_id + len(texts)), texts]
        pq.write_table(
            pa.table(
                columns, schema=pa.schema({"doc_id": pa.int64(), "text": pa.string()})
            ),
            landing_dir / file_name,
        )

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = DuplicateStream(str(landing_dir), output)
    write_parquet("first.parquet", 1, ["cat", "dog"])
    stream.catch_up()
    write_parquet("first.parquet", 1, changed)
    write_parquet("second.parquet", 3, ["cat"])
    with pytest.raises(StreamingQueryException, match="first.parquet has changed"):
        stream.catch_up()
    write_parquet("first.parquet", 1, ["cat", "dog"])
    assert collect_sorted_rows(stream.catch_up().decisions(), "doc_id", "kept") == [
        (1, False),
        (2, True),
        (3, True),
    ]


@pytest.mark.parametrize("listed_files", [1, 10_000])
def test_matches_reference_regardless_of_file_listing_limit(
    deliver, monkeypatch, listed_files
):
    monkeypatch.setattr(exact_dedup, "_MOST_LISTED_FILES", listed_files)
    rng = random.Random(2)
    ids_by_text = defaultdict(list)
    rows = [
        (doc_id, "".join(rng.choices("aAéÉ ", k=rng.randint(0, 4))))
        for doc_id in rng.sample(range(999), 400)
    ]
    for doc_id, text in rows:
        ids_by_text[text.encode().lower()].append(doc_id)
    deliver(*rows[:200])
    assert collect_sorted_rows(
        deliver(*rows[200:]), *DECISION_COLUMNS, "text_sha256"
    ) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_batch_retry_after_ledger_write_is_idempotent(deliver, monkeypatch):
    original_record = DuplicateStream._record

    def record_and_crash(stream, batch_df, batch_id):
        original_record(stream, batch_df, batch_id)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DuplicateStream, "_record", record_and_crash)
        deliver((1, "a"), (2, "a"))
    decisions_df = deliver((0, "A"))
    assert collect_sorted_rows(decisions_df, *DECISION_COLUMNS, "first_id") == [
        (0, 2, 3, False, 1),
        (1, 2, 3, False, 1),
        (2, 2, 3, True, 1),
    ]


def test_edge_case_rows_each_get_a_decision_and_one_row_per_text_is_kept(spark):
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, None, 7, 7, -8)]
    duplicate_rows = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (6, 6, 2, False),
        (6, 6, 2, True),
    ]
    assert_same_rows(
        collect_sorted_rows(
            exact_duplicates(create_edge_case_df(spark)), *DECISION_COLUMNS
        ),
        unique_rows + duplicate_rows,
    )
    assert exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql_and_preserves_session_config(spark):
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert_matches_corpus_sql(
        exact_copies(spark, data_dir("sf0.01")),
        data_dir("sf0.01"),
        EXACT_DUPLICATES_SQL,
    )
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == original_provider
    )
