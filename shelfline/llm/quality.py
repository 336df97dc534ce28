"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed features: one to the target text (the documents
labelled good) and one to the whole raw corpus. A document's importance weight is its likelihood
ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.

The features are unigrams and bigrams of words and of word shapes. Shapes (a word's first and last
byte class, and whether it repeats the previous word) are language-independent and need few labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import (
    Columns,
    flatten_bytes,
    map_partitions,
    map_slices,
    slice_batches,
)
from shelfline.llm.corpus import select_texts
from shelfline.llm.hashing import (
    GOLDEN_GAMMA,
    mix64,
    ngram_hashes,
    run_starts,
    split_words,
    word_hashes,
)
from shelfline.operators.ranking import with_running_totals
from shelfline.sources.folders import ScratchWorkspace, materialise

# Maximum number of labels to use. They are broadcast, at about 16 bytes each.
MAX_LABELS = 1_000_000
BUCKETS = 1 << 16

# Pseudocount added to every bucket in both models, which smooths the ratio of rare buckets towards 1.
PRIOR_COUNT = 5.0

# Byte lookup table for word shapes: letters and digits map to their class, other ASCII is unchanged.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = ord("a")


@dataclass(frozen=True)
class Tempering:
    """Length normalisation for the likelihood ratio, so that weights are comparable across texts of any length.

    A text's log weight is its mean log ratio multiplied by ``passage_features`` (four features per word).
    The mean is smoothed with ``neutral_features`` extra neutral features, so that one outlier word cannot
    dominate a short text, and each feature's log ratio is clipped below at ``least_log_ratio``.
    """

    passage_features: int = 512
    neutral_features: int = 64
    least_log_ratio: float = -8.0


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    size: int | None = None,
    resample_share: float | None = None,
    tempering: Tempering | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``log_ratio``, ``log_weight``, the sampling ``rank`` and a ``kept`` flag for every row.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) define the target text; if there are more than ``max_labels``,
    a deterministic random sample is used. ``log_ratio`` is the text's raw log-likelihood ratio, and
    ``log_weight`` is that ratio after :class:`Tempering`. ``size`` rows are sampled by ``log_weight``. By
    default, ``size`` is the number of rows above the threshold that best separates good labels from bad,
    so the sampling acts as a classifier. Unless both classes are labelled there is no threshold, and
    every row with words is selected.

    If ``resample_share`` is set, that fraction of the rows is also sampled by the raw ratio, which gives
    a sample distributed like the target. This adds ``resample_rank`` and ``resampled``.

    Null or blank texts have a null weight and are never selected. Duplicate rows and rows with a null id
    are each scored; ties go to the lower id. Labels with nulls are ignored, and a document with
    conflicting labels counts as bad. Sampling depends on ``seed`` and the ids, not on partitioning.
    """
    with ScratchWorkspace(docs.sparkSession, "quality") as workspace:
        labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy(
            F.col("doc_id").cast("bigint").alias("doc_id")
        )
        shuffled_labels = labels_by_doc.agg(
            F.expr("min(int(quality)) > 0 AS is_target")
        ).orderBy(F.xxhash64("doc_id"), "doc_id")
        label_sample = F.broadcast(
            workspace.store(shuffled_labels.limit(max_labels), "labels")
        )
        model = ImportanceModel.fit(
            select_texts(docs).join(label_sample, "doc_id", "left")
        )
        weighted = workspace.store(model.weigh(docs, tempering), "weights")
        if size is None:
            size = weighted.filter(
                F.col("log_weight")
                >= _best_threshold(weighted.join(label_sample, "doc_id"))
            ).count()
        ranked = gumbel_top_k(weighted, size, seed)
        if resample_share is not None:
            resample_size = math.ceil(resample_share * weighted.count())
            ranked = gumbel_top_k(
                ranked, resample_size, seed, "log_ratio", ("resample_rank", "resampled")
            )
        return materialise(ranked, "selection")


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each bucket of hashed n-grams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, buckets: int = BUCKETS, prior_count: float = PRIOR_COUNT
    ) -> ImportanceModel:
        """Fit the raw model to every ``text``, and the target model to those where ``is_target`` is true."""
        rows = docs.selectExpr(
            "coalesce(text, '') AS text", "is_target <=> true AS is_target"
        )
        counts = map_partitions(
            rows,
            partial(_count_features, buckets),
            "bucket int, raw bigint, target bigint",
        )
        totals = (
            counts.groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toArrow()
        )
        raw, target = (
            np.bincount(totals["bucket"], totals[name], buckets)
            for name in ("raw", "target")
        )
        expected = raw * target.sum() / max(raw.sum(), 1)
        return cls(np.log((target + prior_count) / (expected + prior_count)))

    def weigh(self, docs: DataFrame, tempering: Tempering | None = None) -> DataFrame:
        """Score each row's full text, returning ``doc_id``, ``log_ratio`` and ``log_weight`` (null if it has no words)."""
        kernel = partial(self._weigh, tempering or Tempering())
        return map_slices(
            select_texts(docs),
            kernel,
            "doc_id bigint, log_ratio double, log_weight double",
        )

    def _weigh(self, tempering: Tempering, batch: pa.RecordBatch) -> Columns:
        row_indices, features = _extract_features(batch["text"], len(self.log_ratios))
        counts = np.bincount(row_indices, minlength=len(batch))
        ratios = self.log_ratios[features]
        raw_sums = np.bincount(row_indices, ratios, len(batch))
        clipped_sums = np.bincount(
            row_indices, np.maximum(ratios, tempering.least_log_ratio), len(batch)
        )
        tempered = (
            clipped_sums
            / np.maximum(counts + tempering.neutral_features, 1)
            * tempering.passage_features
        )
        return batch["doc_id"], *(
            pa.array(values, pa.float64(), counts == 0)
            for values in (raw_sums, tempered)
        )


def gumbel_top_k(
    weighted: DataFrame,
    size: int,
    seed: int = 0,
    weight_col: str = "log_weight",
    output_cols: tuple[str, str] = ("rank", "kept"),
) -> DataFrame:
    """Rank rows by the log weight in ``weight_col`` plus Gumbel noise, and flag the top ``size``.

    ``output_cols`` names the rank and flag columns. The noise is derived from a hash of the id, so
    task retries produce the same sample.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / float(1 << 52)
    keyed = weighted.select(
        F.struct("*").alias("row"),
        (F.col(weight_col) - F.log(-F.log(uniform))).alias("key"),
    )
    ranked = with_running_totals(
        keyed, [], [F.desc_nulls_last("key"), F.asc("row.doc_id")], "key"
    )
    return ranked.selectExpr(
        "row.*",
        f"rank AS {output_cols[0]}",
        f"rank <= {size} AND key IS NOT NULL AS {output_cols[1]}",
    )


def _best_threshold(labelled: DataFrame) -> float:
    """Return the log weight threshold that misclassifies the fewest labels, centred in the widest such gap.

    Log ratios are bounded, so the collected histogram of integer log weights has a few thousand rows at most.
    """
    histogram = labelled.dropna().groupBy(F.floor("log_weight").alias("level"))
    rows = sorted(
        histogram.agg(
            F.count_if("is_target"), F.count_if(~F.col("is_target"))
        ).collect()
    )
    bins, positives, negatives = np.array(rows, np.int64).reshape(-1, 3).T
    error_reduction = np.cumsum(negatives - positives)[:-1]
    if not positives.any() or error_reduction.max(initial=0) == 0:
        return -math.inf
    best = np.lexsort([np.diff(bins), error_reduction])[-1]
    return float(bins[best] + 1 + bins[best + 1]) / 2


def _count_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(2 * buckets, np.int64)
    for batch in slice_batches(batches):
        row_indices, features = _extract_features(batch["text"], buckets)
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        counts += np.bincount(
            2 * features + is_target[row_indices], minlength=2 * buckets
        )
    raw = counts[::2] + counts[1::2]
    target = counts[1::2]
    nonzero_buckets = np.flatnonzero(raw)
    yield nonzero_buckets, raw[nonzero_buckets], target[nonzero_buckets]


def _extract_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every feature."""
    data, offsets = flatten_bytes(texts)
    words = split_words(data, offsets)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    hashes = word_hashes(data, words)
    has_prev_word = ~run_starts(row_indices)
    is_repeat = has_prev_word & ~run_starts(hashes)
    shapes = mix64(
        (
            _BYTE_CLASS[data[words.starts]] << 9
            | _BYTE_CLASS[data[words.ends - 1]] << 1
            | is_repeat
        )
        + GOLDEN_GAMMA
    )
    bigram_mask = has_prev_word[1:]
    features = [
        hashes,
        shapes,
        ngram_hashes(hashes, 2)[bigram_mask],
        ngram_hashes(shapes, 2)[bigram_mask],
    ]
    feature_rows = np.concatenate(
        [
            row_indices,
            row_indices,
            row_indices[has_prev_word],
            row_indices[has_prev_word],
        ]
    )
    return feature_rows, ((np.concatenate(features) >> 32) * buckets >> 32).view(
        np.int64
    )
