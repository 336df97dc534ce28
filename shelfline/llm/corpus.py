"""Input schema conventions and text expressions shared by the document operators.

A corpus has an integer ``doc_id`` column and a ``text`` column. Operators select only these two up
front, so extra columns cannot cause name collisions. Null text is treated as an empty string.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per ``doc_id``, for operators whose output references documents by id.

    Rows with a null id cannot be referenced and are dropped. Rows that share an id are treated as
    duplicates of one document, and the row whose text sorts last is kept. Ids are checked for
    duplicates first, to avoid shuffling the text when they are already unique.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    if (
        valid_docs.groupBy("doc_id")
        .agg(F.count("*").alias("deliveries"))
        .filter("deliveries > 1")
        .isEmpty()
    ):
        return valid_docs
    full_row = F.struct("*")
    return (
        valid_docs.groupBy("doc_id")
        .agg(F.max_by(full_row, F.struct("text", F.to_json(full_row))).alias("row"))
        .select("row.*")
    )


def select_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated with :func:`deduplicate_by_id`."""
    return deduplicate_by_id(select_texts(docs))


def join_to_documents(
    docs: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join narrow ``attributes`` (at most one row per document) with a shuffle hash join to avoid sorting the text."""
    return docs.join(attributes.hint("shuffle_hash"), "doc_id", how)


def filter_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` appears in ``selected``, keeping all columns."""
    ids = selected.select(F.col("doc_id").alias("chosen_id")).hint("shuffle_hash")
    return docs.join(ids, docs["doc_id"] == ids["chosen_id"], "left_semi")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Spark's built-in ``lower`` is faster, but equivalent only for pure ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
