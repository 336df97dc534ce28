"""Detect benchmark contamination in training documents using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.series import let
from shelfline.llm.phrase_index import PositionalIndex, tokenize
from shelfline.operators.salting import salted_left_join
from shelfline.sources.folders import ScratchWorkspace, materialise

WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    distance: int | None = None,
) -> DataFrame:
    """Build a temporary positional index over ``docs`` and run :func:`benchmark_overlap` against it."""
    with ScratchWorkspace(docs.sparkSession, "decontamination") as scratch:
        index = PositionalIndex(scratch.new_folder("postings")).build(docs)
        return materialise(
            benchmark_overlap(index, benchmark, window, distance), "contamination"
        )


def benchmark_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    distance: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed document.

    Each n-gram of ``window`` words in a ``benchmark`` item (``item_id``, ``text``) is searched as an
    exact phrase; a shorter item is searched whole. ``n_hit`` counts the words covered by any match,
    and ``item_ids`` is the sorted list of matched items.

    Setting ``distance`` enables proximity matching, which tolerates reordered or inserted words, and
    adds two columns. ``n_near`` counts the positions where an n-gram's first word has all its other
    words within ``distance`` words, and ``near_item_ids`` lists the corresponding items. Proximity
    matches do not mark a document as ``contaminated``.

    Null text in either table has no words and never matches. Duplicate items count once. An item
    with a null id counts towards ``n_hit`` but is not listed. An empty benchmark flags no documents.
    """
    ngrams = benchmark_windows(benchmark, window)
    matches = index.search(ngrams, distance)

    def add_match_stats(
        docs: DataFrame,
        hits: DataFrame,
        position_expr: str,
        count_col: str,
        items_col: str,
    ) -> DataFrame:
        counts = (
            hits.selectExpr("doc_id", f"{position_expr} AS place")
            .groupBy("doc_id")
            .agg(F.count_distinct("place"))
        )
        matched_items = salted_left_join(
            hits.select("doc_id", "words").distinct(), ngrams, ["words"], ["doc_id"]
        )
        item_lists = matched_items.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("item_id"))
        )
        return (
            docs.join(counts.toDF("doc_id", count_col), "doc_id", "left")
            .join(item_lists.toDF("doc_id", items_col), "doc_id", "left")
            .withColumns(
                {
                    count_col: F.zeroifnull(count_col),
                    items_col: F.coalesce(items_col, F.array()),
                }
            )
        )

    covered_positions = "explode(sequence(position, position + size(words) - 1))"
    overlap = add_match_stats(
        index.lengths(),
        matches.filter("is_phrase"),
        covered_positions,
        "n_hit",
        "item_ids",
    )
    overlap = overlap.withColumn("contaminated", F.col("n_hit") > 0)
    if distance is None:
        return overlap
    return add_match_stats(
        overlap, matches.filter("NOT is_phrase"), "position", "n_near", "near_item_ids"
    )


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Explode benchmark items into word n-grams and return the distinct (``item_id``, ``words``) pairs."""

    def build_ngrams(words: Column) -> Column:
        width = F.least(F.size(words), F.lit(window))
        starts = F.sequence(F.lit(0), F.size(words) - width)
        ngrams = F.transform(
            starts,
            lambda start: F.transform(
                F.sequence(start, start + width - 1), lambda i: words[i]
            ),
        )
        return F.when(width > 0, ngrams)

    if window < 1:
        raise ValueError("window must be positive")
    words = tokenize(F.col("text").cast("string"))
    return benchmark.select(
        "item_id", F.explode(let(words, build_ngrams)).alias("words")
    ).distinct()
