"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: the encoding of ``a + b`` can be derived from those of ``a`` and ``b``. Each
pre-token is split recursively into small leaves, and adjacent encodings are combined by re-merging
only a window of tokens around their boundary.

The window is wide enough once re-merging leaves its outermost tokens unchanged. This holds because a
token sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der
Merwe, 2023), and every pair then lies within the left encoding, the window or the right encoding.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.batches import Columns, binary_array, flatten_bytes, map_slices
from shelfline.llm.corpus import select_texts
from shelfline.llm.vocabulary import (
    WORD_CACHE_SIZE,
    TOKEN_ID_DTYPE,
    WordEncoder,
    pre_tokens,
)

Tokens = tuple[int, ...]

_LEAF_BYTES = 8
_LEAF_TOKENS = 2048
_MERGE_CACHE_SIZE = 200_000
_MAX_CACHED_LENGTH = 16


def encode_documents(
    docs: DataFrame, ranks_file: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenise each row into ``doc_id``, ``n_tokens`` and packed ``ids``. ``round_trip`` adds the ``decoded`` bytes.

    ``ranks_file`` is a vocabulary in tiktoken format and is read only on the driver. There are no
    special tokens. Rows are encoded independently, without a shuffle: duplicate rows and rows with
    a null id each produce an output row, and a null or empty text produces no tokens.
    """
    # Executors hold ids and decoded bytes as well as the texts, which leaves less memory for the merge cache.
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(
        TreeBpe.from_file(ranks_file, merges=_MERGE_CACHE_SIZE // 2)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_bpe.value.encode(batch["text"])
        decoded = [broadcast_bpe.value.decode(ids, offsets)] if round_trip else []
        return batch["doc_id"], np.diff(offsets), binary_array(ids, offsets), *decoded

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return map_slices(select_texts(docs), encode_batch, schema)


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's packed ``ids`` into ``doc_id`` and ``decoded`` bytes. Null ``ids`` decode to empty bytes.

    An out-of-vocabulary token id fails the job.
    """
    broadcast_bpe = encoded.sparkSession.sparkContext.broadcast(
        TreeBpe.from_file(ranks_file)
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["ids"])
        return batch["doc_id"], broadcast_bpe.value.decode(
            data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        )

    packed_ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return map_slices(
        packed_ids, decode_batch, "doc_id bigint, decoded binary", sized_by="ids"
    )


class TreeBpe:
    """BPE tokeniser whose token ids are merge ranks. Ranks must start at 0 and cover every single byte.

    Caches the token ids of up to ``words`` words (or all words of one batch, if that is more) and of
    up to ``merges`` leaves and windows.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        *,
        words: int = WORD_CACHE_SIZE,
        merges: int = _MERGE_CACHE_SIZE,
    ) -> None:
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "ranks must be numbered from 0 without gaps and include all 256 single bytes"
            )
        self._ranks = dict(ranks)
        self._spellings = sorted(ranks, key=ranks.get)
        self._most_words = words
        self._most_merges = merges
        self._merged: dict[bytes, Tokens] = {}

    @classmethod
    def from_file(cls, path: str, **cache_sizes: int) -> TreeBpe:
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            **cache_sizes,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        return self._words.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        return [
            self._decode(ids[start:end]) for start, end in pairwise(offsets.tolist())
        ]

    def reduce(self, data: bytes) -> Tokens:
        """Encode recursively, splitting at a power of two, where long runs have a token boundary anyway."""
        if len(data) <= _LEAF_BYTES:
            return self.merge(data)
        middle = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two adjacent encodings by re-merging a boundary window that doubles on each unstable side."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = self.merge(
                b"".join(
                    [
                        self._spellings[token]
                        for token in left[-n_left:] + right[:n_right]
                    ]
                )
            )
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left, n_right = n_left if left_stable else 2 * n_left, (
                n_right if right_stable else 2 * n_right
            )

    def merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: repeatedly merge the lowest-ranked pair, leftmost first on ties."""
        if (tokens := self._merged.get(data)) is None:
            tokens = self._merge(data)
            if len(self._merged) >= self._most_merges:
                self._merged.clear()
            if len(data) <= _MAX_CACHED_LENGTH:
                self._merged[data] = tokens
        return tokens

    def _merge(self, data: bytes) -> Tokens:
        get_rank, size = self._ranks.get, len(data)
        # Tokens form a linked list indexed by start offset. An end of 0 marks a token merged into its predecessor.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            if not (middle := ends[start]) or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )

    def _encode_word(self, word: bytes) -> bytes:
        ids: list[int] = []
        for piece in map(str.encode, pre_tokens(word.decode())):
            ids += (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_TOKENS:
            return flatten_bytes(self._spelling_array.take(ids))[0].tobytes()
        return self._decode(ids[: len(ids) // 2]) + self._decode(ids[len(ids) // 2 :])

    @cached_property
    def _words(self) -> WordEncoder:
        return WordEncoder(
            lambda words: [self._encode_word(word) for word in words], self._most_words
        )

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array(self._spellings, pa.large_binary())
