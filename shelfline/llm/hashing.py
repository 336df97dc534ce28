"""Vectorised, platform-independent 64-bit hashing of words and n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfline.llm.batches import sizes_to_offsets

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch of texts, with offsets that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def uint64_windows(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data`` and ``beyond`` more offsets, zero-padded."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Tokenise concatenated texts on ASCII whitespace."""
    in_word = np.concatenate(
        [[False], (data != 0x20) & ((data < 0x09) | (data > 0x0D)), [False]]
    )
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Hash the full contents of each word in 8-byte blocks."""
    windows = uint64_windows(data)
    lengths = words.ends - words.starts
    hashes = mix64(
        windows[words.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_idx] - 1) // 8
    offsets = sizes_to_offsets(block_counts)
    word_idx = np.repeat(long_idx, block_counts)
    byte_pos = 8 * (
        np.arange(1, offsets[-1] + 1) - np.repeat(offsets[:-1], block_counts)
    )
    blocks = (
        windows[words.starts[word_idx] + byte_pos]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_pos, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(mix64(blocks) + byte_pos.astype(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )
    return mix64(hashes)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` values."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = mix64(combined * GOLDEN_GAMMA + hashes[shift : shift + count])
    return combined


def widen_hashes(hashes: np.ndarray, current_width: int, width: int) -> np.ndarray:
    """Extend sliding-window hashes from ``current_width`` to ``width`` items by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        hashes ^= hashes >> 29
        current_width += step
    return hashes


def minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the hash with the lowest upper 32 bits in each sliding window, leftmost on ties."""
    minima = hashes & ~LOW_BYTE_MASKS[4] | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < window_size:
        step = min(current_width, window_size - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & LOW_BYTE_MASKS[4]).view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts
