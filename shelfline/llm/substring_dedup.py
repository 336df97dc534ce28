"""Exact substring deduplication, using suffix arrays over bounded shards.

A *window* is the ``length`` bytes starting at some position. A single task cannot sort the suffixes
of a whole corpus, so windows are partitioned such that identical ones always land in the same shard:

1. A window's *anchor* is its minimizer, the lowest hash of the shorter n-grams inside it. Identical
   windows have the same anchor, and adjacent windows usually do too.
2. Windows whose anchor occurs only once cannot repeat. Every other anchor is assigned a partition key
   (``home``), and consecutive windows with the same key are extracted as a *passage*. Identical
   passages are deduplicated and shuffled once, with their count.
3. A suffix array is built for each shard, and adjacent suffixes with a common prefix of ``length``
   bytes mark the repeats (see :mod:`shelfline.llm.suffix_array`).

If an anchor is too frequent for one shard, its passages are repartitioned by longer n-grams, and finally
by the whole window. The result is therefore exact, and shard size stays bounded regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.series import let
from shelfline.llm.batches import Columns, flatten_bytes, map_groups, map_slices
from shelfline.llm.corpus import join_to_documents, select_documents
from shelfline.llm.hashing import (
    LOW_BYTE_MASKS,
    uint64_windows,
    minimizer_positions,
    mix64,
    run_starts,
    widen_hashes,
)
from shelfline.llm.suffix_array import compute_lcp_array, build_suffix_array
from shelfline.sources.folders import ScratchWorkspace, materialise

# Number of windows hashed at a time, small enough to keep the arrays in the CPU cache.
_HASH_CHUNK_SIZE = 1 << 15
# Consecutive windows with the same anchor form one range, but periodic text is split into ranges of this size.
_STRETCH = 512
# Rare anchors are partitioned by the block of text they occur in, so that duplicated text stays contiguous.
_BLOCK = 4096
# Once anchors are whole windows, a block of this size forms only a few distinct passages, however frequent.
_LAST_BLOCK = 16
# Key columns shared by all occurrences of a passage.
_PASSAGE_KEYS = ["home", "digest"]


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning thresholds and shard size. These affect memory and speed, never the result.

    An anchor with up to ``rare`` occurrences shares a partition key with its neighbours, one with up to
    ``crowded`` gets its own key, and a more frequent one is repartitioned. ``shard_bytes`` is the target
    size of each suffix-sorted shard.
    """

    rare: int = 32
    crowded: int = 128
    shard_bytes: int = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 400,
    sharding: ShardingConfig | None = None,
    report_length: int | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans``, and remaining content as ``kept`` and ``text``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also starts
    elsewhere in the input, in any document, overlaps included. All occurrences are removed. Matches never
    cross document boundaries. ``spans`` are the maximal removed ranges, as ``start`` and exclusive ``end``.
    ``kept`` holds the remaining bytes; in ``text``, a partially removed character becomes U+FFFD.

    The last column, ``repeats``, holds the text of the spans that a ``length`` of ``report_length`` would
    remove, by default those actually removed. A shorter ``report_length`` is searched first and acts as a
    prefilter: the second pass skips documents with no span of at least ``length`` bytes.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null and duplicate ids are
    handled as in :func:`shelfline.llm.corpus.deduplicate_by_id`.
    """
    report_length = length if report_length is None else report_length
    sharding = sharding or ShardingConfig()
    if not 2 <= report_length <= length:
        raise ValueError(
            "length must be at least 2, and report_length from 2 to length"
        )
    documents = select_documents(docs).selectExpr("doc_id", "binary(text) AS text")
    removals = reported = _find_repeated_spans(documents, report_length, sharding)
    if report_length < length:
        with ScratchWorkspace(docs.sparkSession, "suspects") as workspace:
            candidates = reported.filter(
                F.exists("spans", lambda span: span.end - span.start >= length)
            )
            removals = _find_repeated_spans(
                workspace.store(
                    join_to_documents(documents, candidates, "left_semi"), "texts"
                ),
                length,
                sharding,
            )
    kept_bytes = F.when(F.isnull("spans"), F.col("text")).otherwise(
        let(F.col("text"), _remove_spans)
    )
    return join_to_documents(
        join_to_documents(documents, removals), reported.toDF("doc_id", "reported")
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        kept_bytes.alias("kept"),
        F.make_valid_utf8(kept_bytes.cast("string")).alias("text"),
        F.coalesce(let(F.col("text"), _extract_reported_snippets), F.array()).alias(
            "repeats"
        ),
    )


def _find_repeated_spans(
    documents: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the repeated ``spans`` of each document that has any."""
    gram_sizes = sorted({max(1, length * 8 // 25), max(1, length * 24 // 25), length})
    with ScratchWorkspace(documents.sparkSession, "substrings") as workspace:
        windows = _find_repeated_windows(
            documents.withColumn("copies", F.lit(1)),
            length,
            gram_sizes,
            sharding,
            workspace,
        )
        return materialise(_merge_windows_into_spans(windows, length), "repeated-spans")


def _find_repeated_windows(
    documents: DataFrame,
    length: int,
    gram_sizes: Sequence[int],
    sharding: ShardingConfig,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return disjoint ranges ``(doc_id, first, last)`` of the start positions of repeated windows.

    ``copies`` is the number of corpus occurrences that an input text represents, capped at 2.
    """
    with ScratchWorkspace(documents.sparkSession, "anchors") as anchor_workspace:
        schema = "doc_id bigint, first int, last int, anchor bigint, occurrences int"
        anchors = anchor_workspace.store(
            map_slices(
                documents, partial(_select_anchors, length, gram_sizes[0]), schema
            ),
            "anchors",
        )
        ranges = _find_candidate_ranges(
            anchors, sharding, can_deal_again=len(gram_sizes) > 1
        )
        passages = workspace.store(
            _extract_passages(documents, ranges, length), "passages"
        )
    passage_counts = passages.groupBy(*_PASSAGE_KEYS, "is_crowded", "text").agg(
        F.expr("int(least(sum(copies), 2)) AS copies")
    )
    distinct = workspace.store(
        passage_counts.withColumn("doc_id", F.monotonically_increasing_id()), "distinct"
    )
    sortable_bytes, n_skewed = distinct.selectExpr(
        "sum(IF(is_crowded, 0, octet_length(text)))", "count_if(is_crowded)"
    ).first()

    shard = F.pmod(
        "home", F.lit((sortable_bytes or 0) // sharding.shard_bytes + 1)
    ).alias("shard")
    sortable = distinct.filter("NOT is_crowded").select(
        shard, *_PASSAGE_KEYS, "copies", "text"
    )
    schema = "home bigint, digest binary, first int, last int"
    repeats = map_groups(
        sortable, ["shard"], partial(_find_repeats_in_shard, length), schema
    )
    if n_skewed:
        skewed = distinct.filter("is_crowded")
        windows = _find_repeated_windows(
            skewed.select("doc_id", "text", "copies"),
            length,
            gram_sizes[1:],
            sharding,
            workspace,
        )
        # Merge adjacent windows first, or the join below would emit a row per window for every occurrence of a passage.
        merged = (
            _merge_windows_into_spans(windows, 1)
            .join(skewed, "doc_id")
            .select(*_PASSAGE_KEYS, F.inline("spans"))
        )
        repeats = repeats.union(
            merged.selectExpr(*_PASSAGE_KEYS, "start AS first", "end - 1 AS last")
        )
    occurrences = passages.select(
        "doc_id", F.col("first").alias("offset"), *_PASSAGE_KEYS
    ).join(repeats, _PASSAGE_KEYS)
    return occurrences.selectExpr(
        "doc_id", "offset + first AS first", "offset + last AS last"
    )


def _select_anchors(length: int, gram: int, batch: pa.RecordBatch) -> Columns:
    """Return ranges of windows that share an anchor, with the number of positions where it was selected in each."""
    data, offsets = flatten_bytes(batch["text"])
    chunk_results = [[np.empty(0, np.int64)] * 5]
    for start in range(0, len(data) - length + 1, _HASH_CHUNK_SIZE):
        hashes = _hash_ngrams(data[start : start + _HASH_CHUNK_SIZE + length - 1], gram)
        minimizers = minimizer_positions(hashes, length - gram + 1)
        is_first = run_starts(minimizers)
        is_first[
            offsets[(offsets >= start) & (offsets < start + len(minimizers))] - start
        ] = True
        firsts = np.flatnonzero(is_first)
        row_indices = np.searchsorted(offsets, start + firsts, side="right") - 1
        lasts = np.minimum(
            np.append(firsts[1:], len(minimizers)) - 1,
            offsets[row_indices + 1] - length - start,
        )
        in_bounds = firsts <= lasts
        firsts = firsts[in_bounds]
        lasts = lasts[in_bounds]
        row_indices = row_indices[in_bounds]
        anchors = hashes[minimizers[firsts]].view(np.int64)
        shift = start - offsets[row_indices]
        is_head = (
            run_starts(anchors)
            | run_starts(row_indices)
            | run_starts(firsts // _STRETCH)
        )
        heads = np.flatnonzero(is_head)
        tails = np.flatnonzero(np.roll(is_head, -1))
        firsts, lasts = firsts + shift, lasts + shift
        chunk_results.append(
            [
                row_indices[heads],
                firsts[heads],
                lasts[tails],
                anchors[heads],
                tails - heads + 1,
            ]
        )
    row_indices, *range_columns, occurrences = map(np.concatenate, zip(*chunk_results))
    return (
        batch["doc_id"].take(row_indices),
        *range_columns,
        occurrences * batch["copies"].to_numpy()[row_indices],
    )


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash every sequence of ``gram`` consecutive bytes."""
    base_width = min(gram, 8)
    return widen_hashes(
        mix64(
            uint64_windows(data)[: len(data) - base_width + 1]
            & LOW_BYTE_MASKS[base_width]
        ),
        base_width,
        gram,
    )


def _find_candidate_ranges(
    anchors: DataFrame, sharding: ShardingConfig, can_deal_again: bool
) -> DataFrame:
    """Return each document's ``ranges`` of windows that may repeat, each with its partition key ``home``.

    Frequent anchors are flagged ``is_crowded`` for repartitioning only if ``can_deal_again`` is true.
    """
    if can_deal_again:
        rare_threshold = min(sharding.rare, sharding.crowded)
        block_size = _BLOCK
        is_rare = f"total <= {rare_threshold}"
        is_skewed = f"total > {sharding.crowded}"
    else:
        block_size = _LAST_BLOCK
        is_rare = "true"
        is_skewed = "false"
    partition_keys = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            F.expr(f"min(xxhash64(doc_id, first DIV {block_size})) AS block"),
        )
        .filter("total > 1")
        .selectExpr(
            "anchor",
            f"IF({is_rare}, block, anchor) AS home",
            f"{is_skewed} AS is_crowded",
        )
    )
    window_spec = Window.partitionBy("doc_id").orderBy("first")
    previous = F.lag(F.expr(f"array(home, first DIV {_BLOCK}, last + 1)")).over(
        window_spec
    )
    extends_previous = (
        previous == F.expr(f"array(home, first DIV {_BLOCK}, first)")
    ) & F.expr("home != anchor")
    return (
        anchors.join(partition_keys.hint("rebalance"), "anchor")
        .withColumn("opens", ~F.coalesce(extends_previous, F.lit(False)))
        .withColumn(
            "first", F.max(F.when(F.col("opens"), F.col("first"))).over(window_spec)
        )
        .groupBy("doc_id", "first", "home", "is_crowded")
        .agg(F.max("last").alias("last"))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("first", "last", "home", "is_crowded")).alias(
                "ranges"
            )
        )
    )


def _extract_passages(
    documents: DataFrame, ranges: DataFrame, length: int
) -> DataFrame:
    def with_passage_text(text: Column, window_range: Column) -> Column:
        return window_range.withField(
            "text",
            F.substring(
                text,
                window_range.first + 1,
                window_range.last - window_range.first + length,
            ),
        )

    passages = let(
        F.col("text"),
        lambda text: F.transform(
            "ranges", lambda window_range: with_passage_text(text, window_range)
        ),
    )
    rows = join_to_documents(documents, ranges, "inner").select(
        "doc_id", "copies", F.inline(passages)
    )
    return rows.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _find_repeats_in_shard(length: int, shard: pa.Table) -> Columns:
    """Return the ranges of repeated windows in each passage of a shard."""
    data, offsets = flatten_bytes(shard["text"])
    suffix_array = build_suffix_array(data, length)
    group_ids = np.cumsum(compute_lcp_array(data, suffix_array, length) < length)
    # Weight each suffix by its passage's copy count, or by zero if its window crosses into the next passage.
    sizes = np.diff(offsets)
    in_bounds = np.arange(len(data)) + length <= np.repeat(offsets[1:], sizes)
    window_counts = np.repeat(shard["copies"].to_numpy(), sizes) * in_bounds
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = (
        np.bincount(group_ids, window_counts[suffix_array])[group_ids] > 1
    )
    edges = np.flatnonzero(np.diff(is_repeated & in_bounds, prepend=False))
    row_indices = np.searchsorted(offsets, edges[::2], side="right") - 1
    return (
        *shard.select(_PASSAGE_KEYS).take(row_indices).columns,
        edges[::2] - offsets[row_indices],
        edges[1::2] - 1 - offsets[row_indices],
    )


def _merge_windows_into_spans(windows: DataFrame, length: int) -> DataFrame:
    """Merge each document's disjoint ranges of ``length``-byte windows into maximal byte ``spans``."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right.first > left.last + length, F.lit(True))

    def merge_ranges(ranges: Column) -> Column:
        return F.zip_with(
            F.filter(ranges, lambda current, i: has_gap(F.get(ranges, i - 1), current)),
            F.filter(ranges, lambda current, i: has_gap(current, F.get(ranges, i + 1))),
            lambda start_range, end_range: F.struct(
                start_range.first.alias("start"), (end_range.last + length).alias("end")
            ),
        )

    ranges = windows.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges")
    )
    return ranges.select(
        "doc_id", let(F.sort_array("ranges"), merge_ranges).alias("spans")
    )


def _remove_spans(text: Column) -> Column:
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.octet_length(text))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _extract_reported_snippets(text: Column) -> Column:
    def extract_snippet(span: Column) -> Column:
        return F.make_valid_utf8(
            F.substring(text, span.start + 1, span.end - span.start).cast("string")
        )

    return F.transform("reported", extract_snippet)
