"""Shingle sets and their parity sketches.

Each shingle is hashed to one cell of a sketch and XOR-ed into it. Shingles shared by two sets cancel
out, so the Hamming distance between two sketches is at most the size of the sets' symmetric difference.
This holds for any cell width. 64-bit cells, called blocks, are selective enough to use as join keys;
1-bit cells give a compact sketch for comparing candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.batches import flatten_bytes
from shelfline.llm.hashing import (
    GOLDEN_GAMMA,
    ngram_hashes,
    run_starts,
    split_words,
    word_hashes,
)

# Maximum number of shingles per set in band 0. The limit quadruples with each subsequent band.
_FIRST_BAND_SIZE = 256
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard similarity of their ``width``-word shingles is at least ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        words = split_words(data, offsets)
        hashes = word_hashes(data, words)
        shingles = ngram_hashes(hashes, self.width)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.width:
                sets.append(ngram_hashes(hashes[start:end], max(end - start, 1)))
            else:
                sorted_shingles = np.sort(shingles[start : end - self.width + 1])
                sets.append(sorted_shingles[run_starts(sorted_shingles)])
        return sets

    def slack(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any similar set."""
        return size * (100 - self.percent) // self.percent

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size of a set that can be similar to one of this size."""
        return -(-size * self.percent // 100)

    def bands(self, size: int) -> range:
        """Return the size bands to index a set in, given that a pair is joined in the band of its larger set."""
        return (
            range(_size_band(size), _size_band(size * 100 // self.percent) + 1)
            if size
            else range(0)
        )

    def blocks(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a join key for each sketch block, derived from its position and value, and a non-empty mask.

        The block count is more than twice the slack, so the join can choose rare blocks.
        """
        n_blocks = max(64, (self.slack(_FIRST_BAND_SIZE << 2 * band) + 1) * 9 // 4)
        sketch = np.zeros(n_blocks, np.uint64)
        np.bitwise_xor.at(sketch, (shingles % n_blocks).astype(np.intp), shingles)
        return (
            sketch
            + (np.arange(n_blocks, dtype=np.uint64) + (band << 48)) * GOLDEN_GAMMA,
            sketch != 0,
        )

    def links(
        self, texts: pa.ChunkedArray, component_ids: np.ndarray | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of similar texts within a batch of bounded size.

        Pairs that pass the Hamming distance filter are checked on shingle hashes, then verified on
        their words. If known ``component_ids`` are given, only the pairs needed to merge components
        (a spanning forest) are yielded, so a large cluster costs about one comparison per text.
        """

        @lru_cache(maxsize=2)
        def exact_shingles(index: int) -> set[tuple[bytes, ...]]:
            words = texts[index].as_py().encode().lower().split()
            return set(
                zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
            )

        def is_similar(left: int, right: int) -> bool:
            if not self._suffices(
                len(np.intersect1d(sets[left], sets[right], True)),
                sets[left],
                sets[right],
            ):
                return False
            return self._suffices(
                len(exact_shingles(left) & exact_shingles(right)),
                exact_shingles(right),
                exact_shingles(left),
            )

        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = bit_sketches(sets)
        labels = np.arange(len(sets)) if component_ids is None else component_ids.copy()
        for left in range(len(sets) - 1):
            others = left + 1 + np.flatnonzero(labels[left + 1 :] != labels[left])
            distances = np.bitwise_count(sketches[others] ^ sketches[left]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = distances * (100 + self.percent) <= (
                sizes[others] + sizes[left]
            ) * (100 - self.percent)
            for right in others[is_candidate].tolist():
                if labels[right] != labels[left] and is_similar(left, right):
                    yield left, right
                    if component_ids is not None:
                        labels[labels == labels[right]] = labels[left]

    def _suffices(
        self, overlap: int, left: Sequence | set, right: Sequence | set
    ) -> bool:
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def bit_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of packed parity bits per set, with the row width sized for the largest set."""
    n_bits = (max(map(len, shingle_sets)) * _BITS_PER_SHINGLE // 64 + 1) * 64
    counts = (
        np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
        for shingles in shingle_sets
    )
    return np.stack([np.packbits(count.astype(np.uint8) & 1) for count in counts]).view(
        np.uint64
    )


def _size_band(size: int) -> int:
    return (((size - 1) // _FIRST_BAND_SIZE).bit_length() + 1) // 2
