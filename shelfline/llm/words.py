"""Word-level text utilities. Words are separated by ASCII whitespace and indexed from 0."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.llm.hashing import split_words

# Matches the same words as ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A half-open range of word indices: [start, end).
Span = tuple[int, int]


def words_of(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def hash_words(text: str | Column) -> Column:
    """Return the SHA-256 of the words joined by single spaces, so whitespace differences do not affect the hash."""
    return F.sha2(F.array_join(words_of(text), " "), 256)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_word_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove the words in ``spans`` (from :func:`merge_spans`) and their trailing whitespace, preserving the rest."""
    if not spans:
        return text
    word_starts = np.append(
        split_words(np.frombuffer(text, np.uint8), np.array([0, len(text)])).starts,
        len(text),
    )
    split_offsets = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(split_offsets[::2], split_offsets[1::2])
    )
