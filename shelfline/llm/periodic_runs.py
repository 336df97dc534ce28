"""Detect and collapse periodic runs: spans in which a sequence of words repeats consecutively.

Every run contains a Lyndon word with the length of its period that, under one of two opposite word
orderings, is the longest Lyndon word starting at its position (Bannai et al., "The Runs Theorem",
2017). Each position therefore yields two candidate periods. A candidate is extended in constant time,
to the right with the document's suffix tree and to the left with that of the reversed document. It
is a run if it spans at least twice its period.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.batches import Columns, flatten_bytes, map_slices
from shelfline.llm.corpus import select_texts
from shelfline.llm.hashing import (
    WordSpans,
    mix64,
    split_words,
    widen_hashes,
    word_hashes,
)
from shelfline.llm.suffix_tree import SuffixTree
from shelfline.llm.words import Span, merge_spans, remove_word_spans

# The forward and backward suffix trees for this many words use about 150 MB in total.
TREE_WORDS = 250_000

_SCHEMA = """
    doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    n_dropped bigint, text string"""


class PeriodicRun(NamedTuple):
    start: int
    length: int
    period: int


def collapse_periodic_runs(
    docs: DataFrame,
    min_length: int = 12,
    screen: bool = True,
    tree_words: int = TREE_WORDS,
) -> DataFrame:
    """Collapse each periodic run to its first period.

    Returns ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the collapsed ``text`` per row.

    A run is a periodic span that cannot be extended in either direction and is at least ``min_length``
    words and twice its smallest ``period`` long. Runs may overlap and are sorted by ``start``, then
    ``period``. A word is dropped if any run contains it after that run's first period; the remaining
    text keeps its formatting.

    Every run contains a repeated n-gram of ``min_length / 2`` words, rounded up. With ``screen``, no
    suffix trees are built for texts without one. For texts longer than ``tree_words`` words, trees are
    built separately for each span covered by repeated n-grams, since no run extends beyond such a
    span. Neither setting changes the result.

    Rows are processed independently without a shuffle, including those with null or duplicate ids.
    Null text is treated as empty and has no runs. Other columns are ignored, and empty input gives
    empty output. Texts may be of any length; the trees use about 600 bytes per indexed word.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    return map_slices(
        select_texts(docs),
        partial(_collapse_batch, min_length, screen, tree_words),
        _SCHEMA,
    )


def find_runs(words: Sequence[Hashable], min_length: int = 2) -> list[PeriodicRun]:
    """Return all runs of at least ``min_length`` words, sorted by start and then by period."""
    word_ids = {word: word_id for word_id, word in enumerate(dict.fromkeys(words), 1)}
    symbols = [word_ids[word] for word in words]
    size = len(words)
    forward = SuffixTree(symbols)
    backward = SuffixTree(symbols[::-1])

    starts = np.tile(np.arange(size + 1), 2)
    ends = np.array(
        _lyndon_ends(forward.suffix_order) + _lyndon_ends(-forward.suffix_order)
    )
    starts = starts[ends <= size]
    ends = ends[ends <= size]
    left = backward.common_prefixes(size - starts, size - ends)
    right = forward.common_prefixes(starts, ends)
    periods = ends - starts
    lengths = left + periods + right
    runs = np.column_stack([starts - left, lengths, periods])[
        lengths >= np.maximum(2 * periods, min_length)
    ]
    return sorted(
        map(PeriodicRun._make, set(map(tuple, runs.tolist()))),
        key=lambda run: (run.start, run.period),
    )


def _lyndon_ends(suffix_order: np.ndarray) -> list[int]:
    """Return the end of the longest Lyndon word at each position.

    This is the position of the next smaller suffix, or ``len(suffix_order)`` if there is none.
    """
    ranks, stack = suffix_order.tolist(), []
    ends = [len(ranks)] * len(ranks)
    for position, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            ends[stack.pop()] = position
        stack.append(position)
    return ends


def _collapse_batch(
    min_length: int, screen: bool, tree_words: int, batch: pa.RecordBatch
) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    words = split_words(data, offsets)
    texts = batch["text"].cast(pa.binary()).to_pylist()
    runs = [[] for _ in texts]
    dropped_counts = [0] * len(texts)
    word_counts = np.diff(words.offsets)
    for row in (
        _texts_with_repeated_ngrams(data, words, _min_repeat_length(min_length))
        if screen
        else range(len(texts))
    ):
        is_long = word_counts[row] > tree_words
        runs[row] = (
            _find_runs_by_span(texts[row], min_length)
            if is_long
            else find_runs(texts[row].split(), min_length)
        )
        repeats = merge_spans(
            (run.start + run.period, run.start + run.length) for run in runs[row]
        )
        texts[row], dropped_counts[row] = remove_word_spans(texts[row], repeats), sum(
            end - start for start, end in repeats
        )
    return batch["doc_id"], word_counts, runs, dropped_counts, texts


def _min_repeat_length(min_length: int) -> int:
    """Return the length of the repeated n-gram that every run is guaranteed to contain.

    A run without its first period equals the run without its last period. Both parts have at least
    this many words, and together they cover the run.
    """
    return (min_length + 1) // 2


def _find_runs_by_span(text: bytes, min_length: int) -> list[PeriodicRun]:
    """Return the same runs as :func:`find_runs`, building suffix trees one span at a time to limit memory use."""
    data = np.frombuffer(text, np.uint8)
    words = split_words(data, np.array([0, len(text)]))
    return [
        run._replace(start=span_start + run.start)
        for span_start, span_end in _repeated_spans(
            word_hashes(data, words), _min_repeat_length(min_length)
        )
        if span_end - span_start >= min_length
        for run in find_runs(
            text[words.starts[span_start] : words.ends[span_end - 1]].split(),
            min_length,
        )
    ]


def _repeated_spans(hashes: np.ndarray, width: int) -> list[Span]:
    """Return the maximal spans covered by ``width``-word n-grams whose hash occurs more than once."""
    _, ngram_ids, counts = np.unique(
        widen_hashes(hashes, 1, width), return_inverse=True, return_counts=True
    )
    edges = np.flatnonzero(np.diff(counts[ngram_ids] > 1, prepend=False, append=False))
    return merge_spans(zip(edges[::2].tolist(), (edges[1::2] + width - 1).tolist()))


def _texts_with_repeated_ngrams(
    data: np.ndarray, words: WordSpans, width: int
) -> list[int]:
    """Return the indices of texts with a repeated ``width``-word n-gram. May include false positives from hashing."""
    ngram_hashes = widen_hashes(word_hashes(data, words), 1, width)
    row_indices = np.repeat(
        np.arange(len(words.offsets) - 1, dtype=np.uint64), np.diff(words.offsets)
    )[: len(ngram_hashes)]
    hash_bits = 64 - len(words.offsets).bit_length()
    keys = np.sort(row_indices << hash_bits | mix64(ngram_hashes) >> 64 - hash_bits)
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> hash_bits).tolist()
