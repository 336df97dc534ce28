"""Key salting for skewed one-to-many joins, where a single parent may have a large share of all children.

Adaptive query execution (AQE) cannot split the right side of a left join. Instead, a hot key's children
are hashed into salt buckets and its parents are replicated once per bucket. Hot keys are detected from
a sample as part of the query plan; all other keys join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of distinct rows of one key that a single task should process.
MAX_ROWS_PER_TASK = 250_000
# Expected number of sampled rows for a key at that limit, regardless of table size.
SAMPLED_ROWS = 128
# Caps the broadcast size. A key is only left out if this many others are at least as hot, which is no longer skew.
MAX_HOT_KEYS = 1 << 18


@dataclass(frozen=True)
class HotKeys:
    """A broadcast table of the number of salt buckets (``parts``) for each hot value of ``keys``.

    It has at most ``MAX_HOT_KEYS`` rows. Rows with any other key get null ``parts`` and ``salt`` 0.
    """

    keys: list[str]
    parts: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], task_rows: int = MAX_ROWS_PER_TASK
    ) -> HotKeys:
        """Detect hot keys in ``df`` and size their salt buckets to hold at most ``task_rows`` distinct rows.

        The sampling rate depends on ``task_rows``, so a hot key is detected regardless of its share of the table.
        Buckets target half that size, which leaves a margin of five standard errors of the estimate.
        Rows are sampled by content hash, so duplicates count once and task retries are deterministic.
        """
        stride = max(task_rows // SAMPLED_ROWS, 1)
        sample = df.selectExpr(*keys, "xxhash64(*) AS row").filter(
            f"{_keys_not_null_sql(keys)} AND row % {stride} = 0"
        )
        num_buckets = F.expr(
            f"int(ceil(approx_count_distinct(row, 0.1) * {2 * stride} / {task_rows})) AS parts"
        )
        hot_keys = sample.groupBy(*keys).agg(num_buckets).filter("parts > 1")
        return cls(
            list(keys),
            F.broadcast(hot_keys.orderBy(F.desc("parts"), *keys).limit(MAX_HOT_KEYS)),
        )

    def known_by(self, keys: Sequence[str], parents: DataFrame) -> HotKeys:
        """Re-key the bucket counts by ``keys``. ``parents`` must map each current key to one value of ``keys``."""
        return HotKeys(
            list(keys),
            F.broadcast(parents.join(self.parts, self.keys).selectExpr(*keys, "parts")),
        )

    def deal(self, children: DataFrame) -> DataFrame:
        """Add ``parts`` and a hash-based ``salt``, which duplicates share. Null keys never match and are dropped."""
        salt_expr = (
            f"pmod(hash({', '.join(children.columns)}), coalesce(parts, 1)) AS salt"
        )
        return (
            children.filter(_keys_not_null_sql(self.keys))
            .join(self.parts, self.keys, "left")
            .selectExpr("*", salt_expr)
        )

    def repeat(self, parents: DataFrame) -> DataFrame:
        """Add ``parts`` and replicate each row once per ``salt`` value."""
        salt_expr = "explode(sequence(0, coalesce(parts, 1) - 1)) AS salt"
        return parents.join(self.parts, self.keys, "left").selectExpr("*", salt_expr)

    def nest(
        self,
        parents: DataFrame,
        children: DataFrame,
        array_col: str,
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Add each parent's distinct ``children`` as the array ``array_col``, or null if it has none.

        A hot parent appears once per ``salt``, with the children in that bucket. Children are deduplicated
        map-side, before the single shuffle that serves both the aggregation and the join.
        """
        keys = [*self.keys, *also_on]
        fields_sql = ", ".join(
            column for column in children.columns if column not in keys
        )
        nested = (
            self.deal(children)
            .groupBy(*keys, "salt")
            .agg(F.expr(f"collect_set(struct({fields_sql})) AS {array_col}"))
        )
        return drop_unmatched_parts(
            self.repeat(parents).join(nested, [*keys, "salt"], "left"), array_col
        )


def drop_unmatched_parts(joined: DataFrame, array_col: str) -> DataFrame:
    """Drop salt buckets with no ``array_col`` entries. A hot key always has children, so it must not look unmatched."""
    return joined.filter(f"parts IS NULL OR array_size({array_col}) > 0").drop("parts")


def explode_arrays(df: DataFrame, *array_cols: str) -> DataFrame:
    """Explode ``array_cols`` into one row per combination of entries; empty arrays yield nulls, as in a left join."""
    for array_col in array_cols:
        df = df.selectExpr("*", f"inline_outer({array_col})").drop(array_col)
    return df


def _keys_not_null_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)
