"""Directly addressable codes for unsigned 32-bit integers (Brisaboa, Ladra and Navarro, 2013).

Level 0 stores the low 8 bits of every value, and each later level stores the next 4 bits of the
values that need them. Each level's continuation bitmap marks the values that extend into the next
level, where a value's index is its rank (the number of set bits before it). A rank directory makes
this lookup a constant number of small reads.

    u32 level count, u32 value count per level
    per level: chunks, then (except in the last level) the bitmap and one u32 rank per 512 bitmap bits

All integers are little-endian. Bits and nibbles are packed starting from the least significant bit.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_UINT32 = np.dtype("<u4")
_RANK_BITS = 512

# Random-access read callback: read(offset, size) returns the bytes in that range.
Reader = Callable[[int, int], bytes]


def encode_codes(values: np.ndarray) -> bytes:
    counts, parts = [], []
    while True:
        width = _level_bit_width(len(counts))
        counts.append(len(values))
        chunks = values.astype(np.uint8)
        if width == 4:
            chunks = np.pad(chunks & 15, (0, len(chunks) % 2))
            chunks = chunks[::2] | chunks[1::2] << 4
        parts.append(chunks)
        has_more_bits = values >= 1 << width
        if not has_more_bits.any():
            return b"".join(
                part.tobytes()
                for part in [np.array([len(counts), *counts], _UINT32), *parts]
            )
        bitmap = np.packbits(
            np.pad(has_more_bits, (0, -len(has_more_bits) % _RANK_BITS)),
            bitorder="little",
        )
        popcounts = (
            np.bitwise_count(bitmap.view(np.uint64))
            .reshape(-1, _RANK_BITS // 64)
            .sum(axis=1)
        )
        parts += [bitmap, (np.cumsum(popcounts) - popcounts).astype(_UINT32)]
        values = np.compress(has_more_bits, values) >> width


class _Level(NamedTuple):
    """Byte offsets of a level's chunks, continuation bitmap and rank directory."""

    chunks: int
    bitmap: int
    ranks: int


class DirectCodes:
    """Random-access decoder that reads only the bytes needed for the requested value or range."""

    def __init__(self, read: Reader) -> None:
        self._read = read
        n_levels = self._number(0)
        counts = np.frombuffer(read(4, 4 * n_levels), _UINT32).tolist()
        self._size = counts[0]
        self._levels = []
        offset = 4 + 4 * n_levels
        for level_index, count in enumerate(counts):
            n_blocks = -(-count // _RANK_BITS)
            bitmap_offset = offset + -(-count * _level_bit_width(level_index) // 8)
            self._levels.append(
                _Level(
                    offset, bitmap_offset, bitmap_offset + n_blocks * _RANK_BITS // 8
                )
            )
            offset = self._levels[-1].ranks + 4 * n_blocks

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, end: int) -> np.ndarray:
        if not 0 <= start <= end <= self._size:
            raise IndexError(f"{start} to {end} is not within {self._size} values")
        return self._from_level(0, start, end)

    def _from_level(self, level_index: int, start: int, end: int) -> np.ndarray:
        level = self._levels[level_index]
        width = _level_bit_width(level_index)
        chunks = self._bytes(
            level.chunks + start * width // 8, level.chunks + -(-end * width // 8)
        )
        if width == 4:
            chunks = np.column_stack([chunks & 15, chunks >> 4]).ravel()[start % 2 :][
                : end - start
            ]
        values = chunks.astype(_UINT32)
        if level_index + 1 < len(self._levels) and end > start:
            block, bit_offset = divmod(start, _RANK_BITS)
            bitmap = self._bytes(
                level.bitmap + block * _RANK_BITS // 8, level.bitmap + -(-end // 8)
            )
            bits = np.unpackbits(
                bitmap, count=bit_offset + end - start, bitorder="little"
            ).view(bool)
            rank = self._number(level.ranks + 4 * block) + int(
                np.count_nonzero(bits[:bit_offset])
            )
            continued_indices = np.flatnonzero(bits[bit_offset:])
            high_bits = np.zeros_like(values)
            high_bits[continued_indices] = self._from_level(
                level_index + 1, rank, rank + len(continued_indices)
            )
            values |= high_bits << width
        return values

    def _bytes(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._read(start, end - start), np.uint8)

    def _number(self, offset: int) -> int:
        return int.from_bytes(self._read(offset, 4), "little")


def _level_bit_width(level: int) -> int:
    return 4 if level else 8
