"""A bounded-size Bloom filter for dropping rows with no join match before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64 million bits: a false positive rate of about 1% at 6 million keys, rising beyond that.
MAX_WORDS = 1 << 20
BITS_PER_KEY = 4


class BloomFilter:
    """A blocked Bloom filter on the ``keys`` of ``members``. Each key sets a few bits in one of ``words`` 64-bit words.

    Only non-zero words are built and broadcast, as part of the query plan, so the filter never has more
    rows than ``members`` or ``words``. There are no false negatives; overfilling only adds false positives.
    """

    def __init__(
        self, members: DataFrame, keys: Sequence[str], words: int = MAX_WORDS
    ) -> None:
        # Equal numbers of different widths hash differently, so cast both sides to the key types of `members`.
        cast_keys = (
            f"CAST({key} AS {key_type})"
            for key, key_type in members.select(*keys).dtypes
        )
        key_hash = f"xxhash64({', '.join(cast_keys)})"
        self._word = F.expr(
            f"shiftrightunsigned({key_hash}, {6 * BITS_PER_KEY}) % {words}"
        )
        bit_masks = (
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
        self._bits = F.expr(" | ".join(bit_masks))
        used_words = members.groupBy(self._word.alias("bloom_word")).agg(
            F.bit_or(self._bits).alias("bloom_bits")
        )
        self._words = F.broadcast(used_words)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return df.join(self._words, self._matches(), "left_semi")

    def reject(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(self._words, self._matches(), "left_anti")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that is true for the rows :meth:`keep` would return."""
        probed = df.join(self._words, self._matches(), "left")
        return probed.withColumn(flag_col, F.isnotnull("bloom_word")).drop(
            "bloom_word", "bloom_bits"
        )

    def _matches(self) -> Column:
        return (self._word == F.col("bloom_word")) & (
            F.col("bloom_bits").bitwiseAND(self._bits) == self._bits
        )
