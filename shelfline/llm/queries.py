"""Queries with the signature ``(spark, data_dir)`` that run each operator on ``documents`` or ``embeddings``.

Large outputs, such as ids and retained bytes, are reported as counts and digests.
:mod:`shelfline.llm.crosscheck` has independent SQL implementations of some of these queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.bpe import encode_documents
from shelfline.llm.decontamination import find_contamination
from shelfline.llm.exact_dedup import DuplicateStream
from shelfline.llm.jaccard_join import cluster_near_duplicates
from shelfline.llm.line_chunks import remove_repeated_chunks
from shelfline.llm.passage_dedup import remove_repeated_passages
from shelfline.llm.periodic_runs import collapse_periodic_runs
from shelfline.llm.pii import PII_KINDS, find_personal_data, masks
from shelfline.llm.quality import select_by_quality
from shelfline.llm.substring_dedup import remove_repeated_substrings
from shelfline.llm.token_counts import count_and_edit
from shelfline.llm.token_store import TokenStore
from shelfline.llm.vector_codes import compress_vectors
from shelfline.llm.vocabulary import get_vocabulary_path
from shelfline.llm.words import hash_words, words_of
from shelfline.operators.salting import with_group_measures
from shelfline.sources.folders import Folder, create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# PII types that are detected by pattern alone, without a context keyword.
BASE_PII_TYPES = ("email", "ip", "card", "phone")

# A repeat longer than this many words counts as a passage. The byte length assumes three letters and a space per word.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 200
# Allows a ten-word window with three inserted words.
NEAR_MATCH_WORDS = 12


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by type, a digest of its base-type spans, and all ``spans`` as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, BASE_PII_TYPES),
        F.sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        *(count_spans(kind) for kind in PII_KINDS if kind not in BASE_PII_TYPES),
        F.expr("bigint(size(spans)) AS n_spans"),
        F.expr("size(spans) > 0 AS has_personal_data"),
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(read_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a ten-word ``benchmark`` window, and report the matching items.

    ``n_near`` and ``n_near_items`` also count near matches, where all of a window's words occur within
    twelve words of its first.
    """
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, distance=NEAR_MATCH_WORDS).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def exact_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which row is kept for each distinct text. Later calls with the same ``output_dir`` read only new files."""
    folder = (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "exact-copies")
    )
    return (
        DuplicateStream(f"{data_dir}/documents.parquet", folder)
        .catch_up()
        .decisions()
        .drop("first_id")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings, and return each document's removal statistics and remaining ``text``.

    Fifty words are often fewer than 400 bytes, so a duplicated paragraph may be kept. ``n_passages`` covers
    those too: it counts the spans of repeated 200-byte substrings with over 50 words, removed or not.
    """
    n_removed = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    n_passages = F.size(
        F.filter("repeats", lambda snippet: F.size(words_of(snippet)) > PASSAGE_WORDS)
    ).cast("bigint")
    return remove_repeated_substrings(
        read_table(spark, data_dir), report_length=PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.expr("bigint(size(spans)) AS n_spans"),
        F.expr("sha2(kept, 256) AS kept_sha256"),
        n_passages.alias("n_passages"),
        F.expr("n_removed > 0 OR n_passages > 0 AS has_repeat"),
        F.expr("n_removed / greatest(n_bytes, 1) AS removed_share"),
        "text",
    )


def redaction_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after PII redaction, recounting only around the masked spans."""
    docs = read_table(spark, data_dir)
    ranks_path = get_vocabulary_path(RANKS_FILE, tokenizer_dir)
    return count_and_edit(docs, masks, ranks_path).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_redacted",
        "n_edits",
        "n_recounted_chars",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, and read back each document's offset, token count and checksum."""
    store = TokenStore(
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "token-files")
    )
    store.write(
        read_table(spark, data_dir), get_vocabulary_path(TOKENIZER, tokenizer_dir)
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the count and digest of each document's multilingual token ids, and the digest of the decoded text."""
    return encode_with_digests(read_table(spark, data_dir), tokenizer_dir).drop("ids")


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``docs`` and return the columns of :func:`bpe_round_trip` plus the packed ``ids``."""
    encoded = encode_documents(
        docs,
        get_vocabulary_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and ``kept`` flag, targeting the text marked good in ``labels``.

    ``resampled`` flags a 25% sample of the corpus, drawn by the raw likelihood ratio.
    """
    return select_by_quality(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels"),
        resample_share=0.25,
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with digests of all its runs and of the collapsed text's words."""
    keyed_runs = F.transform(
        "runs",
        lambda run: F.struct(-run.length, run.start, run.period, run.alias("run")),
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return (
        collapse_periodic_runs(docs)
        .withColumn("longest", F.array_min(keyed_runs)["run"])
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            hash_words("text").alias("collapsed_sha256"),
            "n_words",
            "n_dropped",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from an earlier document, and hash the rest."""
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        hash_words("text").alias("kept_sha256"),
        F.expr("n_removed > 0 AS has_repeat"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's eight-part code and quantisation error, its label's total error, and a codebook digest."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings"), carry=["label"]
    )
    codebooks_csv = ",".join(map(str, compressed.codebooks.flat))
    return with_group_measures(
        compressed.codes, ["label"], [F.sum("error").alias("label_error")], ["vec_id"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(codebooks_csv), 256).alias("codebooks_sha256"),
    )
