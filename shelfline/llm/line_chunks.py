"""Deduplication of multi-line passages by content-defined chunking, using only DataFrame functions.

A chunk ends after any line where a rolling hash of the last few line hashes is divisible by the
target mean length. Boundaries therefore depend only on local content: a passage is split at the same
lines wherever it appears, and inserting a line above it does not shift them.

Chunk matching finds most of a long duplicate, but misses its edges and any duplicate whose chunks are
too short. A second pass compares the rest as overlapping minimum-length passages, which cover all longer ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.series import let
from shelfline.llm.corpus import join_to_documents, select_documents
from shelfline.operators.relational import lookup
from shelfline.sources.folders import ScratchWorkspace, materialise


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    mean_lines: int = 3,
    window: int = 2,
    min_lines: int = 2,
    keep_first: bool = True,
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed_lines`` and ``removed``.

    A passage with at least ``min_lines`` non-blank lines is removed if the same sequence of lines
    occurs elsewhere, in the same document or another. Surrounding blank lines are removed only as part
    of a duplicate chunk. With ``keep_first``, the occurrence with the lowest ``doc_id`` and line number
    is kept, except for lines that also belong to a later occurrence of some passage. ``removed`` lists
    the zero-based ``first`` line and the ``size`` of each contiguous removed range.

    Lines are split on line feeds, and a null or empty text has none. Null and duplicate ids are handled
    as in :func:`shelfline.llm.corpus.deduplicate_by_id`. Only passages with a duplicate fingerprint are
    compared byte for byte, and partial aggregation prevents skew from very frequent passages.
    """
    if min(mean_lines, window, min_lines) < 1:
        raise ValueError("mean_lines, window and min_lines must be positive")
    documents = select_documents(docs)
    with ScratchWorkspace(docs.sparkSession, "line-chunks") as workspace:
        chunks = workspace.store(
            line_chunks(documents, mean_lines, window).filter(
                F.col("filled") >= min_lines
            ),
            "chunks",
        )
        matched = _find_duplicate_passages(chunks, documents, workspace)
        # The first occurrence of a chunk represents its duplicates, so its passages stay in the second pass.
        remaining = workspace.store(
            _exclude_contained(
                _minimal_passages(documents, min_lines), matched.filter("is_later")
            ),
            "passages",
        )
        duplicates = matched.union(
            _find_duplicate_passages(remaining, documents, workspace)
        )
        removals = materialise(
            _merge_overlapping(
                duplicates.filter("is_later") if keep_first else duplicates
            ),
            "removed-chunks",
        )
    lines = _split_lines(F.col("text"))
    removed = F.coalesce("removed", F.array())
    return join_to_documents(documents, removals).select(
        "doc_id",
        F.when(F.isnull("removed"), F.col("text"))
        .otherwise(let(lines, _remaining_text))
        .alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.aggregate(
            removed, F.lit(0).cast("bigint"), lambda acc, chunk: acc + chunk.size
        ).alias("n_removed_lines"),
        removed.alias("removed"),
    )


def line_chunks(documents: DataFrame, mean_lines: int, window: int) -> DataFrame:
    """Return each chunk's ``doc_id``, ``first`` line, ``size``, ``filled`` (non-blank count) and ``fingerprint``."""

    def chunk_struct(lines: Column, first: Column, end: Column) -> Column:
        return let(
            _slice_lines(lines, first, end),
            lambda chunk_lines: F.struct(
                first.alias("first"),
                F.size(chunk_lines).alias("size"),
                F.size(F.filter(chunk_lines, _is_non_blank)).alias("filled"),
                _fingerprint(chunk_lines).alias("fingerprint"),
            ),
        )

    def to_chunks(lines: Column) -> Column:
        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return let(
            let(hashes, lambda hashes: _chunk_boundaries(hashes, mean_lines, window)),
            lambda ends: F.transform(
                ends,
                lambda end, i: chunk_struct(
                    lines, F.zeroifnull(F.get(ends, i - 1)), end
                ),
            ),
        )

    return documents.select(
        "doc_id",
        F.inline(
            F.when(F.col("text") != "", let(_split_lines(F.col("text")), to_chunks))
        ),
    )


def _minimal_passages(documents: DataFrame, min_lines: int) -> DataFrame:
    """Return ``doc_id``, ``first``, ``size`` and ``fingerprint`` per sliding window of ``min_lines`` non-blank lines.

    Each passage includes any blank lines between its non-blank lines.
    """

    def passage_struct(lines: Column, first: Column, end: Column) -> Column:
        fingerprint = _fingerprint(_slice_lines(lines, first, end))
        return F.struct(
            first.alias("first"),
            (end - first).alias("size"),
            fingerprint.alias("fingerprint"),
        )

    def to_passages(lines: Column) -> Column:
        return let(
            F.filter(
                F.sequence(F.lit(0), F.size(lines) - 1),
                lambda i: _is_non_blank(lines[i]),
            ),
            lambda non_blank_idx: F.transform(
                F.filter(
                    non_blank_idx, lambda _, i: i + min_lines <= F.size(non_blank_idx)
                ),
                lambda first, i: passage_struct(
                    lines, first, non_blank_idx[i + min_lines - 1] + 1
                ),
            ),
        )

    return documents.select(
        "doc_id",
        F.inline(
            F.when(F.col("text") != "", let(_split_lines(F.col("text")), to_passages))
        ),
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _slice_lines(lines: Column, first: Column, end: Column) -> Column:
    """Return ``lines[first:end]``, avoiding ``slice``, which inside a lambda copies all lines for each chunk."""
    return F.transform(F.sequence(first, end - 1), lambda i: lines[i])


def _fingerprint(lines: Column) -> Column:
    return F.xxhash64(lines)


def _chunk_boundaries(hashes: Column, mean_lines: int, window: int) -> Column:
    """Return exclusive chunk end offsets, chosen by a cyclic polynomial hash of the last ``window`` lines."""

    def rolling_hash(end: Column) -> Column:
        window_hashes = (
            F.zeroifnull(F.get(hashes, end - lag)) for lag in range(1, window + 1)
        )
        rotated = (
            F.shiftleft(h, lag).bitwiseOR(F.shiftrightunsigned(h, 64 - lag))
            for lag, h in enumerate(window_hashes)
        )
        return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

    n_lines = F.size(hashes)
    return F.filter(
        F.sequence(F.lit(1), n_lines),
        lambda end: (end == n_lines) | (rolling_hash(end) % mean_lines == 0),
    )


def _collect_per_document(chunks: DataFrame, name: str) -> DataFrame:
    return chunks.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "size"))).alias(name)
    )


def _with_content(chunks: DataFrame, documents: DataFrame) -> DataFrame:
    def add_content(lines: Column, chunk: Column) -> Column:
        chunk_lines = _slice_lines(lines, chunk.first, chunk.first + chunk.size)
        return chunk.withField("content", F.array_join(chunk_lines, "\n"))

    contents = let(
        _split_lines(F.col("text")),
        lambda lines: F.transform("chunks", lambda chunk: add_content(lines, chunk)),
    )
    return join_to_documents(
        documents, _collect_per_document(chunks, "chunks"), "inner"
    ).select("doc_id", F.inline(contents))


def _find_duplicate_passages(
    passages: DataFrame, documents: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Return the ``passages`` that occur more than once, in the output schema of :func:`_verify_duplicates`."""
    duplicate_keys = (
        passages.groupBy("fingerprint").count().filter("count > 1").hint("rebalance")
    )
    with ScratchWorkspace(documents.sparkSession, "contents") as scratch:
        candidates = scratch.store(
            _with_content(
                passages.join(duplicate_keys, "fingerprint", "left_semi"), documents
            ),
            "suspects",
        )
        return workspace.store(_verify_duplicates(candidates), "repeats")


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Return candidates whose exact content is duplicated, with ``is_later`` set on all but the first occurrence."""
    position = F.struct("doc_id", "first")
    groups = candidates.groupBy("content").agg(
        F.min(position).alias("earliest"), F.count("*").alias("copies")
    )
    duplicates = lookup(candidates, groups, ["content"]).filter("copies > 1")
    return duplicates.select(
        "doc_id", "first", "size", (position != F.col("earliest")).alias("is_later")
    )


def _explode_lines(passages: DataFrame) -> DataFrame:
    """Explode each passage into one row per ``line``, with the passage's exclusive ``end`` offset."""
    return passages.selectExpr(
        "doc_id",
        "explode(sequence(first, first + size - 1)) AS line",
        "first + size AS end",
    )


def _exclude_contained(passages: DataFrame, chunks: DataFrame) -> DataFrame:
    """Drop ``passages`` fully contained in a single chunk. Joining by line keeps the cost linear in document length."""
    chunk_lines = (
        _explode_lines(chunks).withColumnRenamed("doc_id", "owner").hint("shuffle_hash")
    )
    return passages.join(
        chunk_lines,
        F.expr("doc_id = owner AND first = line AND first + size <= end"),
        "left_anti",
    )


def _merge_overlapping(passages: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``passages`` into a sorted ``removed`` array of ranges."""

    def to_ranges(line_numbers: Column) -> Column:
        starts = F.filter(
            line_numbers,
            lambda line, i: ~F.get(line_numbers, i - 1).eqNullSafe(line - 1),
        )
        ends = F.filter(
            line_numbers,
            lambda line, i: ~F.get(line_numbers, i + 1).eqNullSafe(line + 1),
        )
        return F.zip_with(
            starts,
            ends,
            lambda first, last: F.struct(
                first.alias("first"), (last - first + 1).alias("size")
            ),
        )

    return (
        _explode_lines(passages)
        .groupBy("doc_id")
        .agg(let(F.sort_array(F.collect_set("line")), to_ranges).alias("removed"))
    )


def _remaining_text(lines: Column) -> Column:
    removed_idx = F.flatten(
        F.transform(
            "removed",
            lambda chunk: F.sequence(chunk.first, chunk.first + chunk.size - 1),
        )
    )
    remaining_idx = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_idx)
    return F.array_join(F.transform(remaining_idx, lambda i: lines[i]), "\n")
