"""Corpus pipeline: filter documents by quality, deduplicate, decontaminate and tokenize them.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. The filtering stages preserve all columns of ``docs``. Each of them
drops rows with a null ``doc_id``, deduplicates on ``doc_id``, treats null text as an empty string, and
returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.corpus import deduplicate_by_id, filter_documents
from shelfline.llm.decontamination import find_contamination
from shelfline.llm.exact_dedup import exact_duplicates
from shelfline.llm.jaccard_join import cluster_near_duplicates
from shelfline.llm.quality import select_by_quality
from shelfline.llm.queries import encode_with_digests, read_table
from shelfline.sources.folders import ScratchWorkspace


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling. Documents with no words are dropped."""
    docs = deduplicate_by_id(docs)
    return filter_documents(
        docs,
        select_by_quality(docs, read_table(spark, sf_dir, "labels")).filter("kept"),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring ASCII case and keeping the document with the largest id."""
    docs = deduplicate_by_id(docs)
    return filter_documents(docs, exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    docs = deduplicate_by_id(docs)
    return filter_documents(
        docs, cluster_near_duplicates(docs).filter("doc_id = component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain an n-gram from a benchmark item."""
    docs = deduplicate_by_id(docs)
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_documents(docs, contamination.filter("NOT contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ``ids``, token count, and digests of the ids and the decoded text.

    Rows are encoded independently, so duplicate rows and rows with a null id each produce a result.
    Null or empty text yields no tokens, and long text is never truncated. Other columns are dropped,
    and empty input returns an empty result.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet and then deleting the previous one."""
    docs = read_table(spark, sf_dir)
    previous_workspace = None
    for name, stage in STAGES:
        workspace = ScratchWorkspace(spark, name)
        docs = workspace.store(stage(spark, docs, sf_dir), "documents")
        if previous_workspace:
            previous_workspace.close()
        previous_workspace = workspace
    return docs
