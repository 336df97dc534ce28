import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfline.llm.quality import (
    BUCKETS,
    ImportanceModel,
    Tempering,
    gumbel_top_k,
    select_by_quality,
)
from shelfline.llm.queries import quality_selection, read_table
from tests.llm.support import (
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, data_dir, collect_sorted_rows

GOLDEN, LONGS = 0x9E3779B97F4A7C15, 1 << 64


def splitmix64_mix(value):
    """Apply the SplitMix64 finalizer."""
    value %= LONGS
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % LONGS
    value = (value ^ value >> 27) * 0x94D049BB133111EB % LONGS
    return value ^ value >> 31


def word_hash(word):
    first, *rest = (
        splitmix64_mix(int.from_bytes(word[offset : offset + 8], "little"))
        for offset in range(0, len(word), 8)
    )
    return splitmix64_mix(
        first
        + len(word)
        + sum(
            splitmix64_mix(block_hash + 8 * i * GOLDEN)
            for i, block_hash in enumerate(rest, 1)
        )
    )


def classify_byte(byte):
    char = bytes([byte])
    if char.islower() or byte > 127:
        return ord("a")
    return ord("0" if char.isdigit() else "A" if char.isupper() else char)


def get_feature_buckets(text):
    words = text.encode().split()
    shape_hashes = [
        splitmix64_mix(
            (
                classify_byte(word[0]) << 9
                | classify_byte(word[-1]) << 1
                | (word == prev_word)
            )
            + GOLDEN
        )
        for prev_word, word in pairwise([None, *words])
    ]
    unigrams = list(map(word_hash, words)), shape_hashes
    bigrams = [
        splitmix64_mix(left * GOLDEN + right)
        for hashes in unigrams
        for left, right in pairwise(hashes)
    ]
    return [
        (feature >> 32) * BUCKETS >> 32
        for feature in [*unigrams[0], *unigrams[1], *bigrams]
    ]


def reference_weights(texts, target_ids, tempering):
    """Return the untempered and tempered log importance weights, each keyed by document ID."""
    features = {
        doc_id: get_feature_buckets(text)
        for doc_id, text in texts.items()
        if text.encode().split()
    }
    raw_counts = Counter(bucket for buckets in features.values() for bucket in buckets)
    target_counts = Counter(
        bucket for doc_id in target_ids for bucket in features.get(doc_id, ())
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log((target_counts[bucket] + 5) / (count * target_fraction + 5))
        for bucket, count in raw_counts.items()
    }

    def compute_tempered_weight(buckets):
        clipped_sum = sum(
            max(log_ratios[bucket], tempering.least_log_ratio) for bucket in buckets
        )
        return (
            clipped_sum
            / (len(buckets) + tempering.neutral_features)
            * tempering.passage_features
        )

    untempered = {
        doc_id: sum(map(log_ratios.get, buckets))
        for doc_id, buckets in features.items()
    }
    return untempered, {
        doc_id: compute_tempered_weight(buckets) for doc_id, buckets in features.items()
    }


def reference_ranks(weights):
    def gumbel_sort_key(doc_id):
        seed_hash = xxhash.xxh64_intdigest(bytes(4), 42)
        uniform = (
            (xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed_hash) >> 12)
            + 0.5
        ) / 2**52
        return math.log(-math.log(uniform)) - weights[doc_id], doc_id

    return {
        doc_id: rank
        for rank, doc_id in enumerate(sorted(weights, key=gumbel_sort_key), 1)
    }


def reference_threshold(weights, labels):
    """Return the midpoint of the gap between floored labelled weights with the fewest errors, preferring the widest."""
    labelled_weights = [
        (math.floor(weights[doc_id]), is_good)
        for doc_id, is_good in labels.items()
        if doc_id in weights
    ]
    gaps = pairwise(sorted({weight for weight, _ in labelled_weights}))
    scored_gaps = (
        (
            sum((weight > low) == is_good for weight, is_good in labelled_weights),
            high - low,
            low,
            high,
        )
        for low, high in gaps
    )
    *_, low, high = max(scored_gaps)
    return (low + 1 + high) / 2


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.mark.parametrize(
    ("scale", "max_labels"), [("sf0.001", 1000), ("sf0.01", 1000), ("sf0.01", 60)]
)
def test_predicts_held_out_labels(spark, scale, max_labels):
    docs_df, labels_df = (
        read_table(spark, data_dir(scale), name) for name in ("documents", "labels")
    )
    is_held_out = F.xxhash64("doc_id", F.lit("fold")) % 2 == 0
    selection_df = select_by_quality(
        docs_df, labels_df.filter(~is_held_out), max_labels=max_labels
    )
    held_out_df = selection_df.join(labels_df.filter(is_held_out), "doc_id")
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99
    assert keep_rate_by_label[0] <= 0.05


def test_sampling_follows_weights_regardless_of_partitioning(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", f"IF(id % 2 = 0, {math.log(3)}D, 0D) AS log_weight"
    )
    sampled_ids = {
        row.doc_id for row in gumbel_top_k(weighted_df, 2000).filter("kept").collect()
    }
    assert len(sampled_ids) == 2000
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) / 2000 == pytest.approx(
        0.75, abs=0.03
    )
    assert {
        row.doc_id
        for row in gumbel_top_k(weighted_df.repartition(7), 2000)
        .filter("kept")
        .collect()
    } == sampled_ids
    assert {
        row.doc_id
        for row in gumbel_top_k(weighted_df, 2000, seed=1).filter("kept").collect()
    } != sampled_ids


def test_raw_model_and_weights_use_untruncated_text(spark):
    # The spam suffix is synthetic.
    clean_text = generate_text(1, 3000)
    spam_text = generate_text(1, 3000) + " BUY!!! NOW!!!" * 300
    train_df = spark.createDataFrame(
        [(clean_text, True), (spam_text, None)], "text string, is_target boolean"
    )
    weighted_df = ImportanceModel.fit(train_df).weigh(
        create_documents_df(spark, [(1, clean_text), (2, spam_text)])
    )
    weights = dict(collect_sorted_rows(weighted_df, "doc_id", "log_weight"))
    assert weights[1] > 0 > weights[2]
    assert np.allclose(ImportanceModel.fit(train_df.filter("is_target")).log_ratios, 0)


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (4, 1), (None, 0), (6, None), (99, 0)]]
)
def test_keeps_all_non_blank_edge_case_rows_without_threshold(spark, labels):
    selection_df = select_by_quality(
        create_edge_case_df(spark), create_labels_df(spark, labels)
    )
    assert_same_rows(
        collect_sorted_rows(selection_df, "doc_id", "kept"),
        [(doc_id, bool((text or "").strip())) for doc_id, text in edge_case_rows()],
    )


def test_selects_requested_size_despite_ties_and_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "same text")] * 5)
    labels_df = create_labels_df(spark, [(1, 1), (1, 0)])
    assert select_by_quality(docs_df, labels_df, size=2).filter("kept").count() == 2
    assert select_by_quality(create_documents_df(spark, []), labels_df).count() == 0


def test_query_matches_reference_weights_ranks_and_both_samples(spark):
    corpus_dir = data_dir("sf0.001")
    texts = load_sample_texts()
    labels = dict(
        collect_sorted_rows(
            read_table(spark, corpus_dir, "labels"), "doc_id", "quality"
        )
    )
    untempered, tempered = reference_weights(
        texts, list(filter(labels.get, labels)), Tempering()
    )
    ranks = reference_ranks(tempered)
    resample_ranks = reference_ranks(untempered)
    threshold = reference_threshold(tempered, labels)
    sample_size = sum(weight >= threshold for weight in tempered.values())
    selection_df = quality_selection(spark, corpus_dir)
    assert sorted(row["rank"] for row in selection_df.collect()) == list(
        range(1, len(texts) + 1)
    )
    expected = [
        (
            doc_id,
            untempered[doc_id],
            tempered[doc_id],
            ranks[doc_id],
            ranks[doc_id] <= sample_size,
            rank,
            rank <= len(texts) / 4,
        )
        for doc_id, rank in resample_ranks.items()
    ]
    assert_same_rows(collect_sorted_rows(selection_df.dropna()), expected)
    assert list(resample_ranks) != sorted(untempered, key=untempered.get, reverse=True)


def test_tempering_is_configurable(spark):
    texts = {
        1: generate_text(1, 200),
        2: generate_text(2, 9) + " WOW! " * 400,
        3: "Éloquently-overlong",
    }
    tempering = Tempering(passage_features=1, neutral_features=0, least_log_ratio=-0.5)
    selection_df = select_by_quality(
        create_documents_df(spark, texts.items()),
        create_labels_df(spark, [(1, 1)]),
        tempering=tempering,
    )
    assert_same_rows(
        collect_sorted_rows(selection_df, "doc_id", "log_weight"),
        list(reference_weights(texts, [1], tempering)[1].items()),
    )
