"""Cross-document passage deduplication using seed-and-extend matching.

A *window* is ``length`` consecutive words, and its *anchor* is the minimum hash of the shorter
n-grams inside it (winnowing: Schleimer et al., 2003). Identical windows have the same anchor, and
adjacent windows usually share one, so a small set of anchors represents all windows.

1. Join documents on their anchors. Each is paired only with the anchor's *source*, its earliest
   occurrence in the corpus, so a million copies of a passage yield a million *seeds*, not all pairs.
2. Fetch the words around the source and extend the seed left and right by comparing the actual
   words. A match of at least ``length`` words is a repeat.
3. A window that differs from its anchor's source may still equal another such window. These few are
   extracted as *segments* and reprocessed with the hash of the whole window as the anchor. That
   resolves all of them unless hashes collide, which only costs another iteration.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.llm.batches import Columns, flatten_bytes, map_slices
from shelfline.llm.corpus import join_to_documents, select_documents
from shelfline.llm.hashing import (
    minimizer_positions,
    mix64,
    run_starts,
    split_words,
    widen_hashes,
    word_hashes,
)
from shelfline.llm.words import merge_spans, remove_word_spans
from shelfline.operators.salting import explode_salts, collect_salts, with_salt
from shelfline.sources.folders import ScratchWorkspace, materialise
from shelfline.sources.stored import create_empty_df

# Source text is fetched in blocks of this many words, padded to cover any window anchored in the block.
BLOCK_WORDS = 128

# A segment is a slice of a document starting at word ``offset``. Positions are relative to the document start.
_SEGMENT_KEY = ["doc_id", "offset"]
_SOURCE_BLOCK_KEY = ["source_id", "source_offset", "block"]
_REPEAT_TYPE = "struct<start: int, end: int, source_id: bigint, source_start: int>"


class Repeat(NamedTuple):
    start: int
    end: int
    source_id: int
    source_start: int


class _AnchorSelection(NamedTuple):
    """Parallel arrays with each anchor's text index, hash, position, and the range of windows that selected it."""

    owners: np.ndarray
    anchors: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _Winnowing:
    length: int
    gram: int
    hash_bits: int

    def choices(self, texts: pa.Array) -> _AnchorSelection:
        data, offsets = flatten_bytes(texts)
        words = split_words(data, offsets)
        hashes = mix64(widen_hashes(word_hashes(data, words), 1, self.gram))
        minimizers = minimizer_positions(hashes, self.length - self.gram + 1)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))[
            : len(minimizers)
        ]
        windows = np.flatnonzero(
            np.arange(len(minimizers)) + self.length <= words.offsets[row_indices + 1]
        )
        is_first = run_starts(minimizers[windows])
        firsts = windows[is_first]
        lasts = windows[np.roll(is_first, -1)]
        anchors = hashes[minimizers[firsts]] >> 64 - self.hash_bits
        row_starts = words.offsets[row_indices[firsts]]
        relative_positions = (
            minimizers[firsts] - row_starts,
            firsts - row_starts,
            lasts + 1 - row_starts,
        )
        return _AnchorSelection(
            row_indices[firsts], anchors.view(np.int64), *relative_positions
        )


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    seed_length: int | None = None,
    hash_bits: int = 64,
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and the remaining ``text`` per document.

    A word is removed if it lies within ``length`` consecutive words that also occur in the original
    text of a document with a smaller id. The earliest copy is therefore kept, as are passages repeated
    only within one document. Words are compared without normalisation, and the remaining text keeps
    its formatting. Each entry in ``repeats`` matches the word range ``[start, end)`` to document
    ``source_id``, beginning at its word ``source_start``. Entries may overlap.

    Anchors are ``hash_bits``-bit hashes of ``seed_length`` words (half a window by default). Both
    settings affect performance, but never which words are removed.

    Null text is treated as empty, and text shorter than ``length`` words is unchanged. Other columns
    are ignored, and empty input gives empty output. Null and duplicate ids are handled as in
    :func:`shelfline.llm.corpus.deduplicate_by_id`.
    """
    winnowing = _Winnowing(
        length, (length + 1) // 2 if seed_length is None else seed_length, hash_bits
    )
    if not 1 <= winnowing.gram <= length:
        raise ValueError("seed_length must be from 1 to length")
    spark = docs.sparkSession
    documents = select_documents(docs).selectExpr("doc_id", "binary(text) AS text")
    matches = create_empty_df(
        spark, StructType.fromDDL(f"doc_id bigint, repeat {_REPEAT_TYPE}")
    )
    with ScratchWorkspace(spark, "passages") as workspace:
        segments = documents.withColumn("offset", F.lit(0))
        while not (seeds := _find_seeds(segments, winnowing, workspace)).isEmpty():
            extended = _extend_seeds(segments, seeds, winnowing, workspace)
            matches = matches.union(extended.select("doc_id", F.explode("repeats")))
            segments = extended.select("doc_id", F.inline("undecided"))
            winnowing = _Winnowing(length, length, hash_bits)
        repeats = materialise(
            matches.groupBy("doc_id").agg(F.collect_list("repeat").alias("repeats")),
            "repeats",
        )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, repeats array<{_REPEAT_TYPE}>, text string"
    return map_slices(join_to_documents(documents, repeats), _remove_repeats, schema)


def _find_seeds(
    pieces: DataFrame, winnowing: _Winnowing, work: ScratchWorkspace
) -> DataFrame:
    """Return the ``seeds`` (shared anchors and their source positions) for each segment and source block.

    Only anchors that occur in multiple documents are included. Their sources also appear, as self-matches.
    """
    with ScratchWorkspace(pieces.sparkSession, "anchors") as scratch:
        schema = "doc_id bigint, offset int, anchor bigint, position int"
        anchors = with_salt(
            scratch.store(
                map_slices(pieces, partial(_emit_anchors, winnowing), schema), "anchors"
            ),
            "doc_id",
        )
        location = F.expr(
            "struct(doc_id AS source_id, offset AS source_offset, position)"
        )
        sources = (
            anchors.groupBy("anchor")
            .agg(
                F.min(location).alias("earliest"),
                F.max("doc_id").alias("latest_id"),
                collect_salts(),
            )
            .filter("earliest.source_id < latest_id")
            .selectExpr(
                "anchor",
                "earliest.*",
                f"int(earliest.position DIV {BLOCK_WORDS}) AS block",
                "salts",
            )
        )
        seeds = (
            anchors.drop("position")
            .join(explode_salts(sources), ["anchor", "salt"])
            .groupBy(*_SEGMENT_KEY, *_SOURCE_BLOCK_KEY, "salt")
            .agg(
                F.sort_array(F.collect_list(F.struct("position", "anchor"))).alias(
                    "seeds"
                )
            )
        )
        return work.store(seeds, "seeds")


def _extend_seeds(
    pieces: DataFrame, seeds: DataFrame, winnowing: _Winnowing, work: ScratchWorkspace
) -> DataFrame:
    """Extend the seeds and return each seeded segment's ``repeats`` and remaining ``undecided`` sub-segments."""
    required_blocks = (
        seeds.filter("source_id < doc_id")
        .groupBy(*_SOURCE_BLOCK_KEY)
        .agg(collect_salts())
        .groupBy("source_id", "source_offset")
        .agg(F.collect_list(F.struct("block", "salts")))
        .toDF(*_SEGMENT_KEY, "blocks")
    )
    with ScratchWorkspace(pieces.sparkSession, "extension") as scratch:
        seeded = pieces.join(seeds.hint("shuffle_hash"), _SEGMENT_KEY, "left_semi")
        seeded = scratch.store(
            seeded.join(required_blocks.hint("shuffle_hash"), _SEGMENT_KEY, "left"),
            "seeded",
        )
        schema = "source_id bigint, source_offset int, block int, salts bigint, start int, excerpt binary"
        excerpts = map_slices(
            seeded.filter("blocks IS NOT NULL"),
            partial(_extract_blocks, winnowing),
            schema,
        )
        hits = (
            seeds.join(explode_salts(excerpts), [*_SOURCE_BLOCK_KEY, "salt"], "left")
            .withColumn("excerpt", F.expr("IF(source_id < doc_id, excerpt, NULL)"))
            .groupBy(*_SEGMENT_KEY)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("source_id", "seeds", "start", "excerpt"))
                ).alias("hits")
            )
        )
        schema = f"doc_id bigint, repeats array<{_REPEAT_TYPE}>, undecided array<struct<offset: int, text: binary>>"
        extended = map_slices(
            seeded.drop("blocks").join(hits, _SEGMENT_KEY),
            partial(_extend_batch, winnowing),
            schema,
        )
        return work.store(extended, "extended")


def _emit_anchors(winnowing: _Winnowing, batch: pa.RecordBatch) -> Columns:
    """Emit the first occurrence of each distinct anchor per segment, so that periodic text yields few rows."""
    row_indices, anchors, positions, *_ = winnowing.choices(batch["text"])
    order = np.lexsort([anchors, row_indices])
    first_seen = np.sort(
        order[run_starts(anchors[order]) | run_starts(row_indices[order])]
    )
    offsets = batch["offset"].to_numpy()[row_indices[first_seen]]
    return (
        batch["doc_id"].take(row_indices[first_seen]),
        offsets,
        anchors[first_seen],
        offsets + positions[first_seen],
    )


def _extract_blocks(winnowing: _Winnowing, batch: pa.RecordBatch) -> Columns:
    """Extract each segment's requested blocks as padded excerpts with their start positions."""
    rows = []
    for segment in batch.to_pylist():
        words = segment["text"].split()
        offset = segment["offset"]
        for request in segment["blocks"]:
            block_start = request["block"] * BLOCK_WORDS - offset
            start = max(block_start - (winnowing.length - winnowing.gram), 0)
            excerpt = b" ".join(
                words[start : block_start + BLOCK_WORDS + winnowing.length - 1]
            )
            rows.append(
                (
                    segment["doc_id"],
                    offset,
                    request["block"],
                    request["salts"],
                    offset + start,
                    excerpt,
                )
            )
    return list(zip(*rows))


def _extend_batch(winnowing: _Winnowing, batch: pa.RecordBatch) -> Columns:
    row_indices, *anchor_columns = winnowing.choices(batch["text"])
    anchors = np.column_stack(anchor_columns)
    bounds = np.searchsorted(row_indices, np.arange(len(batch) + 1))
    repeats, undecided = [], []
    for row, (start, end) in zip(batch.to_pylist(), pairwise(bounds)):
        segment = _Segment(
            row["offset"],
            row["text"].split(),
            anchors[start:end].tolist(),
            winnowing.length,
        )
        repeats.append(segment.match(row["hits"]))
        undecided.append(segment.undecided())
    return batch["doc_id"], repeats, undecided


class _Segment:
    """Holds the words of a segment and tracks which of its windows are still candidate repeats."""

    def __init__(
        self,
        offset: int,
        words: list[bytes],
        choices: Iterable[Sequence[int]],
        length: int,
    ) -> None:
        self._offset = offset
        self._words = words
        self._length = length
        self._is_open = bytearray(len(words) - length + 1)
        self._places = defaultdict(list)
        for anchor, position, first, end in choices:
            self._places[anchor].append((position, first, end))

    def match(self, hits: Sequence[dict]) -> list[Repeat]:
        """Extend the seeds in ``hits`` into repeats. A hit with no excerpt means this document is the source."""
        seeds = [
            (hit, seed["position"], *occurrence)
            for hit in hits
            for seed in hit["seeds"]
            for occurrence in self._places[seed["anchor"]]
        ]
        for hit, source_position, position, first, end in seeds:
            if hit["excerpt"] or source_position != self._offset + position:
                self._is_open[first:end] = b"\x01" * (end - first)
        excerpt_words = {
            hit["excerpt"]: hit["excerpt"].split() for hit in hits if hit["excerpt"]
        }
        repeats = []
        for hit, source_position, position, first, end in seeds:
            if hit["excerpt"] and 1 in self._is_open[first:end]:
                left, right = _match_extent(
                    self._words,
                    position,
                    excerpt_words[hit["excerpt"]],
                    source_position - hit["start"],
                )
                if (n_windows := left + right - self._length + 1) > 0:
                    self._is_open[position - left : position - left + n_windows] = (
                        bytes(n_windows)
                    )
                    doc_position = self._offset + position
                    repeats.append(
                        Repeat(
                            doc_position - left,
                            doc_position + right,
                            hit["source_id"],
                            source_position - left,
                        )
                    )
        return repeats

    def undecided(self) -> list[tuple[int, bytes]]:
        """Return the offset and text of each contiguous range of unresolved windows."""
        return [
            (
                self._offset + windows.start(),
                b" ".join(
                    self._words[windows.start() : windows.end() + self._length - 1]
                ),
            )
            for windows in re.finditer(b"\x01+", self._is_open)
        ]


def _match_extent(
    words: list[bytes], position: int, source: list[bytes], source_position: int
) -> tuple[int, int]:
    """Count the matching words before a seed and from the start of the seed onwards."""
    left, limit = 0, min(position, source_position)
    while (
        left < limit
        and words[position - left - 1] == source[source_position - left - 1]
    ):
        left += 1
    right = 0
    limit = min(len(words) - position, len(source) - source_position)
    while right < limit and words[position + right] == source[source_position + right]:
        right += 1
    return left, right


def _remove_repeats(batch: pa.RecordBatch) -> Columns:
    texts, removed_counts, repeats = [], [], []
    for text, matches in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist()):
        repeats.append(
            _merge_adjacent_matches(Repeat(**match) for match in matches or ())
        )
        spans = merge_spans((repeat.start, repeat.end) for repeat in repeats[-1])
        texts.append(remove_word_spans(text, spans))
        removed_counts.append(sum(end - start for start, end in spans))
    return (
        batch["doc_id"],
        np.diff(split_words(*flatten_bytes(batch["text"])).offsets),
        removed_counts,
        repeats,
        texts,
    )


def _merge_adjacent_matches(matches: Iterable[Repeat]) -> list[Repeat]:
    """Merge matches that are contiguous in the same source but were found in separate blocks."""
    diagonals = defaultdict(list)
    for match in matches:
        diagonals[match.source_id, match.source_start - match.start].append(
            (match.start, match.end)
        )
    return sorted(
        Repeat(start, end, source_id, start + shift)
        for (source_id, shift), spans in diagonals.items()
        for start, end in merge_spans(spans)
    )
