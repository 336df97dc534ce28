"""Small corpora and helpers for testing the text operators. All texts defined here are synthetic."""

from __future__ import annotations

import base64
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.vocabulary import SPLIT_PATTERN, get_vocabulary_path
from shelfline.sources.folders import materialise
from tests.support import data_dir, collect_sorted_rows

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "spans words position term count first last size home key rank kept class leader digest locator "
    "edits ids start log_weight is_target n_tokens deliveries row chosen_id range"
).split()

# Fragments for generating texts that cover every kind of pre-token boundary.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "b",
        "the",
        "The",
        "'s",
        "'re",
        "'l",
        "'",
        "7",
        "42",
        ".",
        ",",
        "!!",
        "-",
        "_",
        "\x00",
        "\x7f",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u3000",
    ),
    *("é", "É", "ß", "«", "\u0301", "٣", "½", "\u200b", "’", "中文", "あ", "😀"),
]


def generate_text(seed: int, words: int) -> str:
    """Generate a text of random pseudo-words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po an el or ush".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def generate_edge_case_texts(seed: int, count: int, pieces: int = 30) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, pieces)))
        for _ in range(count)
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of ``(id, text)`` rows, backed by a few Parquet files."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return materialise(spark.createDataFrame(table).coalesce(3), "texts")


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a null id, a duplicate row, and one id with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(4, 30_000)),
        (None, generate_text(5, 40)),
        (6, generate_text(6, 90)),
        (6, generate_text(6, 90)),
        (7, "a " + generate_text(7, 30)),
        (7, "b " + generate_text(8, 30)),
        (-8, "Émile \x00 中文 😀"),
    ]


def edge_case_documents() -> dict[int, str]:
    """Return :func:`edge_case_rows` deduplicated to one text per non-null id."""
    rows = sorted(
        (doc_id, text or "") for doc_id, text in edge_case_rows() if doc_id is not None
    )
    return dict(rows)


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, edge_case_rows()).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def load_sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    return dict(
        duckdb.sql(
            f"SELECT doc_id, coalesce(text, '') FROM '{data_dir(scale)}/documents.parquet'"
        ).fetchall()
    )


def assert_matches_corpus_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        expected = connection.execute(sql)
        assert result_df.columns == [column[0] for column in expected.description]
        assert sorted(collect_sorted_rows(result_df)) == sorted(expected.fetchall())


@cache
def tiktoken_encoding(name: str) -> tiktoken.Encoding:
    entries = map(
        bytes.split, Path(get_vocabulary_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
