"""Shared utilities for the byte-level tokenizers: vocabulary files, pre-tokenization and cached word encoding.

In Spark, token ids are packed into a binary column of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, TOKEN_ID_DTYPE)`` reads without copying.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from shelfline.llm.batches import binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# The pattern that byte-level BPE vocabularies use to split a text into pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of encoded words cached per Python worker, at about 150 bytes each.
WORD_CACHE_SIZE = 600_000

_PRE_TOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
_MAX_CACHED_WORD_LENGTH = 32


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def pre_tokens(text: str) -> list[str]:
    """Split by :data:`SPLIT_PATTERN`, matching tiktoken, which treats the newest Unicode letters as symbols."""
    if text.isascii() or text.isprintable():
        return _PRE_TOKEN_PATTERN.findall(text)
    return [
        text[match.start() : match.end()]
        for match in _PRE_TOKEN_PATTERN.finditer(
            "".join(map(_mask_unknown_character, text))
        )
    ]


@cache
def _mask_unknown_character(character: str) -> str:
    is_known = (
        character.isascii()
        or character.isspace()
        or _get_alphanumeric_encoding().encode_ordinary(character)
    )
    return character if is_known else "#"


@cache
def _get_alphanumeric_encoding() -> tiktoken.Encoding:
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    return tiktoken.Encoding(
        "classes",
        pat_str=r"[\p{L}\p{N}]",
        mergeable_ranks=single_byte_ranks,
        special_tokens={},
    )


class WordEncoder:
    """Encodes batches of texts, calling ``encode_words`` only on distinct words that are not cached.

    A word is the text between two consecutive offsets from :func:`find_split_offsets` and contains
    one or a few pre-tokens. The cache is bounded and affects only performance.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], list[bytes]],
        cache_size: int = WORD_CACHE_SIZE,
    ) -> None:
        self._encode_words = encode_words
        self._remembered = cache_size
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        data, offsets = flatten_bytes(texts)
        split_offsets = find_split_offsets(data, offsets)
        words = binary_array(data, split_offsets).dictionary_encode()
        packed = self._packed(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, word_offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(split_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _packed(self, words: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        if len(self._known) + len(cache_misses) > self._remembered:
            self._known = {
                word: ids for word, ids in zip(words, packed) if ids is not None
            }
        for index, ids in zip(
            cache_misses, self._encode_words([words[index] for index in cache_misses])
        ):
            packed[index] = ids
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = ids
        return packed


def find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which concatenated UTF-8 texts can be split without changing their pre-tokens.

    Splits fall between texts, where an ASCII letter or digit is followed by any other ASCII character
    and, if the text continues with non-whitespace, before a space and on both sides of a line feed.
    All non-ASCII whitespace starts with byte C2 or one of E1 to E3.
    """
    is_alphanumeric = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    next_is_visible = is_visible[1:] & ~is_boundary[1:-1]
    ends_line = (data[:-1] == 0x0A) & next_is_visible
    is_boundary[:-2] |= ends_line | ((data[:-1] == 0x20) & next_is_visible)
    is_boundary[1:-1] |= ends_line | (
        is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
    )
    return np.flatnonzero(is_boundary)
