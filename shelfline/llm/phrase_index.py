"""A positional inverted index with phrase and proximity search, using only DataFrame functions.

Each input partition becomes one segment of postings ``(term, doc_id, position)`` grouped by term, so
building needs no shuffle and frequent terms are spread across all segments. A search reads only the
index and processes terms from least to most frequent:

1. Intersect the posting lists of each query's two rarest terms at the required distance. Queries with
   the same pair share this work, so the candidate count scales with postings rather than queries.
2. Read only the blocks around those candidates from the other posting lists. A Bloom filter discards
   the rest during the scan, so the long posting lists of common terms are never shuffled.
3. Align those postings by offset to reconstruct the term sequence at each candidate position. Phrase
   queries are matched by joining on that sequence, and proximity queries by filtering on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.series import let
from shelfline.llm.corpus import ascii_lower, select_documents
from shelfline.operators.bloom import BloomFilter
from shelfline.sources.folders import Folder, ScratchWorkspace, materialise

# After A-Z is lower-cased, every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = "term string, doc_id bigint, position int"
# End-of-document sentinel, safe because tokens are never empty. Its postings give the document lengths.
_END_TERM = ""
_BLOCK_KEY = ["doc_id", "block"]
_TERM_PAIR_KEY = ["rarest", "second"]

# Query-side tables are broadcast if the estimated query size is within this limit; otherwise they use a shuffle join.
BROADCAST_BYTES = 32 << 20


def tokenize(text: Column) -> Column:
    """Split text into the ASCII-lower-cased tokens used by the index."""
    return F.array_remove(
        F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATORS), ""
    )


class PositionalIndex:
    """A positional index stored in ``folder``. Once built, it can be reused for any number of searches.

    Queries are DataFrames with a ``words`` array column, as produced by :func:`tokenize`. Queries are
    deduplicated, and null or empty queries match nothing.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def build(self, docs: DataFrame) -> PositionalIndex:
        """Index ``docs``. Null and duplicate ids are handled as in :func:`shelfline.llm.corpus.deduplicate_by_id`."""
        terms = let(
            F.col("text"), lambda text: F.array_append(tokenize(text), _END_TERM)
        )
        postings = select_documents(docs).select(
            "doc_id", F.posexplode(terms).alias("position", "term")
        )
        # Sorting by hash groups terms as well as sorting by text does, and enables radix sort.
        postings.sortWithinPartitions(F.xxhash64("term")).write.parquet(
            self._folder.path
        )
        return self

    def postings(self) -> DataFrame:
        return self._stored().filter(F.col("term") != _END_TERM)

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document."""
        return (
            self._stored()
            .filter(F.col("term") == _END_TERM)
            .selectExpr("doc_id", "bigint(position) AS n_words")
        )

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Return ``words``, ``doc_id`` and the start ``position`` of every exact phrase match."""
        return self.search(queries).drop("is_phrase")

    def proximity_matches(self, queries: DataFrame, distance: int) -> DataFrame:
        """Return ``words``, ``doc_id`` and ``position`` of every proximity match.

        A match is an occurrence of the query's first word with all its other words at most ``distance``
        words before or after it, in any order.
        """
        return self.search(queries, distance).filter("NOT is_phrase").drop("is_phrase")

    def search(self, queries: DataFrame, distance: int | None = None) -> DataFrame:
        """Return phrase matches, plus proximity matches if ``distance`` is set, distinguished by ``is_phrase``."""
        if distance is not None and distance < 0:
            raise ValueError("distance must not be negative")
        with ScratchWorkspace(self._folder.spark, "search") as workspace:
            search = _Search(self.postings(), queries, distance, workspace)
            matches = search.phrases().withColumn("is_phrase", F.lit(True))
            if distance is not None:
                matches = matches.union(
                    search.neighbourhoods(distance).withColumn(
                        "is_phrase", F.lit(False)
                    )
                )
            return materialise(matches, "matches")

    def _stored(self) -> DataFrame:
        return self._folder.spark.read.schema(_POSTINGS_SCHEMA).parquet(
            self._folder.path
        )


class _Search:
    """Materialised intermediate results shared by phrase and proximity matching for one set of queries."""

    def __init__(
        self,
        postings: DataFrame,
        queries: DataFrame,
        distance: int | None,
        workspace: ScratchWorkspace,
    ) -> None:
        distinct_queries = workspace.store(
            queries.select("words").filter("size(words) > 0").distinct(), "queries"
        )
        query_bytes = "octet_length(array_join(words, '')) + 32 * size(words)"
        total_bytes, max_words = distinct_queries.selectExpr(
            f"sum({query_bytes})", "max(size(words))"
        ).first()
        self._are_few = (total_bytes or 0) <= BROADCAST_BYTES
        self._plans = workspace.store(
            self._two_rarest(postings, distinct_queries), "plans"
        )
        # Maximum distance a match can extend from its rarest term. That range spans at most two blocks.
        self._reach = max(max_words or 1, 2 * (distance or 0))
        self.survivors = workspace.store(
            self._intersect(postings, workspace, in_order=distance is None), "survivors"
        )
        required_blocks = self.survivors.select("doc_id", self._blocks_around("at"))
        filtered_postings = BloomFilter(required_blocks, _BLOCK_KEY).keep(
            postings.withColumn("block", self._block_of(F.col("position")))
        )
        ordered_terms = F.sort_array(F.collect_list(F.struct("position", "term")))[
            "term"
        ]
        self._blocks = workspace.store(
            filtered_postings.groupBy(*_BLOCK_KEY).agg(ordered_terms.alias("terms")),
            "blocks",
        )

    def phrases(self) -> DataFrame:
        query_patterns = self._plans.selectExpr(
            *_TERM_PAIR_KEY, "gap", "offset", "size(words) AS width"
        ).distinct()
        spans = (
            self.survivors.join(
                self._query_side(query_patterns), [*_TERM_PAIR_KEY, "gap"]
            )
            .selectExpr(
                "doc_id", "at - offset AS first", "at - offset + width - 1 AS last"
            )
            .filter("first >= 0")
            .distinct()
        )
        candidate_phrases = self._with_terms(spans).selectExpr(
            "terms AS words", "doc_id", "first AS position"
        )
        return candidate_phrases.join(
            self._query_side(self._plans.select("words")), "words", "left_semi"
        )

    def neighbourhoods(self, distance: int) -> DataFrame:
        def is_proximity_match(position: Column) -> Column:
            index = position - F.col("first")
            start = F.greatest(index - distance, F.lit(0))
            nearby_terms = F.slice(
                "terms", start + 1, F.greatest(index + distance + 1 - start, F.lit(0))
            )
            return (F.get("terms", index) == F.col("words")[0]) & (
                F.size(F.array_except("words", nearby_terms)) == 0
            )

        bounds = F.greatest(F.col("at") - 2 * distance, F.lit(0)).alias(
            "first"
        ), F.expr(f"at + {2 * distance} AS last")
        match_positions = F.filter(
            F.expr(f"sequence(greatest(at - {distance}, 0), at + {distance})"),
            is_proximity_match,
        )
        return (
            self._with_terms(
                self.survivors.select(
                    "doc_id", "at", *_TERM_PAIR_KEY, *bounds
                ).distinct()
            )
            .join(
                self._query_side(self._plans.select(*_TERM_PAIR_KEY, "words")),
                _TERM_PAIR_KEY,
            )
            .filter("forall(words, word -> array_contains(terms, word))")
            .select("words", "doc_id", F.explode(match_positions).alias("position"))
            .distinct()
        )

    def _two_rarest(self, postings: DataFrame, queries: DataFrame) -> DataFrame:
        """Select the ``rarest`` and ``second`` rarest terms of each query whose terms are all in the index.

        ``offset`` is the rarest term's position in the query, and ``gap`` is the signed distance to the second.
        """
        terms = queries.select("words", F.posexplode("words").alias("offset", "term"))
        distinct_terms = self._query_side(terms.select("term").distinct())
        frequencies = (
            postings.join(distinct_terms, "term", "left_semi")
            .groupBy("term")
            .count()
            .hint("rebalance")
        )
        # Prefer a different second term: a term is always near itself, so it would filter nothing.
        second_term = F.expr(
            "coalesce(get(filter(ranked, own -> own.term != ranked[0].term), 0), ranked[0])"
        )
        return (
            terms.join(frequencies, "term", "left")
            .groupBy("words")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "term", "offset"))).alias(
                    "ranked"
                )
            )
            .filter("ranked[0].count IS NOT NULL")
            .withColumn("other", second_term)
            .selectExpr(
                *("words", "ranked[0].term AS rarest", "ranked[0].offset AS offset"),
                *("other.term AS second", "other.offset - ranked[0].offset AS gap"),
            )
        )

    def _intersect(
        self, postings: DataFrame, workspace: ScratchWorkspace, in_order: bool
    ) -> DataFrame:
        """Find the positions (``at``) where a query's ``rarest`` term has its ``second`` in range, ``gap`` words away."""

        def filter_postings(source: DataFrame, *term_columns: str) -> DataFrame:
            terms = self._plans.select(
                F.explode(F.array(*term_columns)).alias("term")
            ).distinct()
            return source.join(self._query_side(terms), "term", "left_semi")

        pair_postings = workspace.store(
            filter_postings(postings, *_TERM_PAIR_KEY), "lists"
        )
        rarest_postings = filter_postings(pair_postings, "rarest").selectExpr(
            "doc_id", "term AS rarest", "position AS at"
        )
        second_postings = filter_postings(pair_postings, "second").withColumn(
            "block", self._block_of(F.col("position"))
        )
        join_keys = [*_TERM_PAIR_KEY, "gap"] if in_order else _TERM_PAIR_KEY
        return (
            rarest_postings.select("*", self._blocks_around("at"))
            .join(second_postings, _BLOCK_KEY)
            .selectExpr(
                "doc_id", "at", "rarest", "term AS second", "position - at AS gap"
            )
            .filter(F.abs("gap") <= self._reach)
            .join(
                self._query_side(self._plans.select(*join_keys).distinct()),
                join_keys,
                "left_semi",
            )
        )

    def _with_terms(self, spans: DataFrame) -> DataFrame:
        """Add the ``terms`` from position ``first`` through ``last``, truncated at the end of the document."""
        for bound in ("first", "last"):
            join_keys = ["doc_id", f"{bound}_block"]
            spans_with_block = spans.withColumn(
                f"{bound}_block", self._block_of(F.col(bound))
            )
            spans = spans_with_block.join(
                self._blocks.toDF(*join_keys, f"{bound}_terms"), join_keys, "left"
            )
        block_terms = F.expr(
            "IF(first_block = last_block OR last_terms IS NULL, first_terms, first_terms || last_terms)"
        )
        terms = F.slice(
            block_terms,
            F.col("first") % (2 * self._reach) + 1,
            F.expr("last - first + 1"),
        )
        return spans.withColumn("terms", terms)

    def _block_of(self, position: Column) -> Column:
        return F.floor(position / (2 * self._reach))

    def _blocks_around(self, position_col: str) -> Column:
        bounds = (
            F.greatest(F.col(position_col) - self._reach, F.lit(0)),
            F.col(position_col) + self._reach,
        )
        return F.explode(F.sequence(*map(self._block_of, bounds))).alias("block")

    def _query_side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self._are_few else df.hint("rebalance")
