"""Exact Jaccard similarity self-join on word shingles, using parity sketches and the pigeonhole principle.

The sketches of two similar sets differ in at most ``slack`` blocks, so they match in at least one of
any ``slack + 1`` blocks (see :mod:`shelfline.llm.parity_sketch`). The join applies this in three stages:

1. *Screen.* A document with more than ``slack`` unique blocks cannot match any other. This prunes
   most of a corpus. Exact duplicates are reduced to a single representative.
2. *Join.* The remaining candidates are joined, per size band, on their ``slack + 1`` rarest blocks,
   which keeps boilerplate out of the join keys. Documents that share a block are grouped under the
   lowest id among them (the ``leader``), so a pair is not generated again for each shared block.
3. *Verify.* Candidate groups are partitioned into tiles of bounded size, each compared within one task.

Nothing is sampled or capped. Shingles are compared as 64-bit hashes, then matches are verified on the words.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.batches import (
    Columns,
    binary_array,
    flatten_bytes,
    map_groups,
    map_slices,
    sizes_to_offsets,
)
from shelfline.llm.corpus import select_documents, filter_documents
from shelfline.llm.hashing import run_starts
from shelfline.llm.parity_sketch import Similarity
from shelfline.operators.graph import connected_components
from shelfline.operators.relational import lookup
from shelfline.operators.salting import explode_salts, collect_salts, with_salt
from shelfline.sources.folders import ScratchWorkspace, materialise

NEAR_DUPLICATE = Similarity(width=5, percent=75)
TILE_BYTES = 2 << 20

# Per-document overhead added to the text size, which limits the number of short documents in a tile.
_DOCUMENT_BYTES = 1024
_PROBES_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 256


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its cluster.

    Clusters are the connected components of the similarity graph, and the threshold is inclusive.
    Texts are tokenised on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle
    width forms a single shingle. A null or blank text has no shingles and matches nothing. Null and
    duplicate ids are handled as in :func:`shelfline.llm.corpus.deduplicate_by_id`.

    Pairs already known to be connected are skipped, so the cost of a large cluster is roughly linear
    in its text size. ``tile_bytes`` bounds memory per task and does not affect the result.
    """
    with ScratchWorkspace(docs.sparkSession, "jaccard") as workspace:
        join = _SimilarityJoin(
            select_documents(docs), similarity, tile_bytes, workspace
        )
        components = connected_components(
            join.links(join.single_tiles(), spanning=True)
        )
        pending_tiles = workspace.store(
            join.tile_pairs(join.split_by(components)), "unsettled"
        )
        if not pending_tiles.isEmpty():
            components = connected_components(
                join.links(pending_tiles, spanning=True).union(components)
            )
        clusters = join.members.join(
            components.toDF("representative", "root"), "representative", "left"
        )
        result = clusters.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, representative) AS component_id"
        )
        return materialise(result, "near-duplicates")


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    tile_bytes: int = TILE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs ``(high, low)`` of representatives, and each ``doc_id``'s ``representative``.

    Documents with the same words are represented by the lowest id among them. The number of pairs is
    quadratic in cluster size, so prefer :func:`cluster_near_duplicates`, which has the same matching rules.
    """
    with ScratchWorkspace(docs.sparkSession, "jaccard") as workspace:
        join = _SimilarityJoin(
            select_documents(docs), similarity, tile_bytes, workspace
        )
        candidates = join.neighbours.selectExpr(
            "leader", "doc_id", "weight", "doc_id AS class", "false AS in_core"
        )
        pairs = join.links(join.tile_pairs(candidates), spanning=False).distinct()
        return materialise(pairs, "similar-pairs"), materialise(
            join.members, "representatives"
        )


class _SimilarityJoin:
    """Materialised intermediate results of a similarity join: representatives and candidate groups."""

    def __init__(
        self,
        documents: DataFrame,
        similarity: Similarity,
        tile_bytes: int,
        workspace: ScratchWorkspace,
    ) -> None:
        self._similarity = similarity
        self._tile_bytes = tile_bytes
        self._tile_count = F.ceil(F.sum("weight") / tile_bytes).alias("tiles")
        self._work = workspace
        with ScratchWorkspace(documents.sparkSession, "screen") as scratch:
            screened = workspace.store(
                _screen_candidates(documents, similarity, scratch), "screened"
            )
        self.members = screened.drop("is_suspect")
        self._suspects = workspace.store(
            filter_documents(documents, screened.filter("is_suspect")), "suspects"
        )
        with ScratchWorkspace(documents.sparkSession, "blocks") as scratch:
            self.neighbours = workspace.store(
                _candidate_groups(self._suspects, similarity, scratch), "neighbours"
            )

    def single_tiles(self) -> DataFrame:
        """Hash-partition each candidate group into tiles, replicating its leader to every tile."""
        tiles = F.when(
            F.expr("doc_id = leader"), F.expr("sequence(0, tiles - 1)")
        ).otherwise(F.array(_tile_id()))
        tiled = self._with_tile_count().withColumn("tile", F.explode(tiles))
        return tiled.selectExpr(
            "leader", "tile", "tile AS partner", "doc_id", "doc_id AS class"
        )

    def split_by(self, components: DataFrame) -> DataFrame:
        """Return the members of multi-tile groups with their component (``class``) and an ``in_core`` flag.

        The core is a subset whose members need not be compared with each other. It is the group's largest
        component or, if larger, the members returned by :func:`_docs_without_larger_match`, such as templated pages.
        """
        members = (
            self._with_tile_count()
            .filter("tiles > 1")
            .join(components.toDF("doc_id", "root"), "doc_id", "left")
        )
        members = members.selectExpr(
            "leader", "doc_id", "weight", "coalesce(root, doc_id) AS class"
        )
        members = self._work.store(members, "classed")
        component_weights = members.groupBy("leader", "class").agg(
            F.sum("weight").alias("weight")
        )
        largest_component = F.expr("max(struct(weight, class)) AS core")
        cores = component_weights.groupBy("leader").agg(
            largest_component, F.sum("weight").alias("total")
        )
        members = self._work.store(lookup(members, cores, ["leader"]), "cored")
        oversized = members.filter(F.expr("total - core.weight") > self._tile_bytes)
        if oversized.isEmpty():
            return members.selectExpr(
                "leader", "doc_id", "weight", "class", "class = core.class AS in_core"
            )
        texts = self._suspects.join(
            oversized.select("doc_id", "class").distinct(), "doc_id"
        )
        unmatched = _docs_without_larger_match(
            texts, self._similarity, self._work
        ).withColumn("is_aloof", F.lit(True))
        members = members.join(unmatched, "doc_id", "left")
        weights = (
            members.filter("is_aloof")
            .groupBy("leader")
            .agg(F.sum("weight").alias("aloof_weight"))
        )
        in_core = "IF(aloof_weight > core.weight, is_aloof IS NOT NULL, class = core.class) AS in_core"
        return lookup(members, weights, ["leader"]).selectExpr(
            "leader", "doc_id", "weight", "class", in_core
        )

    def tile_pairs(self, members: DataFrame) -> DataFrame:
        """Return tile pairs that cover every pair of documents in a group, unless both are ``in_core``.

        Core tiles are numbered from -1 down, and the others from 0 up.
        """
        counts_by_side = members.groupBy("leader", "in_core").agg(self._tile_count)
        tile_counts = counts_by_side.groupBy("leader").agg(
            F.expr("max(IF(in_core, tiles, 0)) AS core_tiles"),
            F.expr("max(IF(in_core, 0, tiles)) AS other_tiles"),
        )
        return (
            lookup(members, tile_counts, ["leader"])
            .filter("other_tiles > 0")
            .withColumn("tiles", F.expr("IF(in_core, core_tiles, other_tiles)"))
            .withColumn(
                "own", F.when(F.col("in_core"), -1 - _tile_id()).otherwise(_tile_id())
            )
            .withColumn(
                "met",
                F.expr(
                    "explode(sequence(IF(in_core, 0, -core_tiles), other_tiles - 1))"
                ),
            )
            .selectExpr(
                "leader",
                "least(own, met) AS tile",
                "greatest(own, met) AS partner",
                "doc_id",
                "class",
            )
        )

    def links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return the verified similar pairs ``(high, low)`` within each tile or tile pair."""
        compare = partial(_compare_tile, self._similarity, spanning)
        with_texts = tiles.join(self._suspects, "doc_id")
        return map_groups(
            with_texts,
            ["leader", "tile", "partner"],
            compare,
            "high bigint, low bigint",
        )

    def _with_tile_count(self) -> DataFrame:
        return lookup(
            self.neighbours,
            self.neighbours.groupBy("leader").agg(self._tile_count),
            ["leader"],
        )


def _tile_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), "tiles")


def _screen_candidates(
    documents: DataFrame, similarity: Similarity, workspace: ScratchWorkspace
) -> DataFrame:
    """Return each document's ``n_shingles``, ``representative`` and join candidate flag, ``is_suspect``.

    Probes, the blocks used for screening, are packed into one row per bucket and batch for the shuffle.
    """
    schema = "doc_id bigint, n_shingles bigint, digest binary, needed bigint, n_probes bigint, probes binary"
    profiles = workspace.store(
        map_slices(documents, partial(_select_probes, similarity), schema), "profiles"
    )
    buckets = (
        _MIN_BUCKETS
        + (profiles.agg(F.sum("n_probes")).first()[0] or 0) // _PROBES_PER_BUCKET
    )
    packed = map_slices(
        profiles.select("doc_id", "probes"),
        partial(_pack_probes, buckets),
        "bucket bigint, keys binary, owners binary",
        sized_by="probes",
        slice_bytes=8 << 20,
    )
    shared_counts = map_groups(
        packed, ["bucket"], _count_shared_probes, "doc_id bigint, shared bigint"
    )
    representatives = profiles.groupBy("digest").agg(F.min("doc_id").alias("lowest"))
    return (
        lookup(profiles, representatives, ["digest"])
        .join(
            shared_counts.groupBy("doc_id").agg(F.sum("shared").alias("shared")),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles > 0, lowest, doc_id) AS representative",
            "n_shingles > 0 AND doc_id = lowest AND zeroifnull(shared) >= needed AS is_suspect",
        )
    )


def _select_probes(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Select each document's probes and the minimum number it must share to be a candidate.

    Probes are a prefix of a sketch's non-empty blocks, so two similar sketches each emit a prefix of
    their shared blocks, and at most ``slack`` other probes. Only probes emitted by both are counted,
    so a document's threshold is capped at what its smallest possible match is guaranteed to emit.

    A probe that repeats within the batch is counted locally and emitted only once, so frequent
    probes do not skew the buckets.
    """
    shingle_sets = similarity.shingle_sets(batch["text"])
    probes = [np.empty(0, np.uint64)]
    probe_counts = []
    thresholds = []
    for shingles in shingle_sets:
        slack = similarity.slack(len(shingles))
        sketches = (
            similarity.blocks(shingles, band)
            for band in similarity.bands(len(shingles))
        )
        prefixes = [
            keys[non_empty][: slack + _extra_probe_count(slack)]
            for keys, non_empty in sketches
        ]
        probes += prefixes
        probe_counts.append(sum(map(len, prefixes)))
        guaranteed_overlap = _extra_probe_count(
            similarity.slack(similarity.smallest_partner(len(shingles)))
        )
        thresholds.append(
            min(min(map(len, prefixes), default=0) - slack, guaranteed_overlap)
        )
    keys = np.concatenate(probes)
    doc_idx = np.repeat(np.arange(len(shingle_sets)), probe_counts)
    is_first, is_duplicate = _duplicate_masks(keys)
    emitted_counts = np.bincount(doc_idx[is_first], minlength=len(shingle_sets))
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return (
        batch["doc_id"],
        [len(shingles) for shingles in shingle_sets],
        [hashlib.sha256(text.lower()).digest() for text in texts],
        np.array(thresholds)
        - np.bincount(doc_idx[is_duplicate], minlength=len(shingle_sets)),
        emitted_counts,
        binary_array(keys[is_first], sizes_to_offsets(emitted_counts)),
    )


def _extra_probe_count(slack: int) -> int:
    """Return the number of probes to emit beyond the ``slack`` that a similar sketch may not share."""
    return slack // 3 + 4


def _pack_probes(buckets: int, batch: pa.RecordBatch) -> Columns:
    """Bucket probes by their low 32 bits and emit the high 32 bits; collisions only add false candidates."""
    data, offsets = flatten_bytes(batch["probes"])
    halves = data.view("<u4").reshape(-1, 2)
    bucket_ids = (halves[:, 0] % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets) // 8)
    starts = np.flatnonzero(run_starts(bucket_ids[order]))
    bounds = np.append(starts, len(order))
    return (
        bucket_ids[order[starts]],
        binary_array(halves[order, 1], bounds),
        binary_array(doc_ids[order], bounds),
    )


def _count_shared_probes(bucket: pa.Table) -> Columns:
    _, is_duplicate = _duplicate_masks(flatten_bytes(bucket["keys"])[0].view("<u4"))
    return np.unique(
        flatten_bytes(bucket["owners"])[0].view(np.int64)[is_duplicate],
        return_counts=True,
    )


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each key, and all occurrences of duplicated keys."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    is_first = np.empty_like(starts)
    is_duplicate = np.empty_like(starts)
    is_first[order], is_duplicate[order] = starts, ~(starts & np.roll(starts, -1))
    return is_first, is_duplicate


def _candidate_groups(
    candidates: DataFrame, similarity: Similarity, workspace: ScratchWorkspace
) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``weight`` rows such that any two similar candidates share a leader.

    This is prefix filtering. All sketches use one block order: non-empty before empty, then rare before
    common. The first block that two similar sketches share is then among the first ``slack + 1`` of both.
    Unshared blocks are only counted: ``spare`` is ``slack + 1`` minus the number of non-empty blocks.
    """
    schema = "doc_id bigint, weight bigint, band bigint, spare bigint, key bigint, filled boolean"
    blocks = workspace.store(
        map_slices(candidates, partial(_emit_blocks, similarity), schema), "blocks"
    )
    shared_keys = blocks.groupBy("key").count().filter("count > 1").hint("rebalance")
    window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("filled"), "count", "key"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_shared_non_empty = F.count_if("filled").over(unbounded_window)
    ranked = blocks.join(shared_keys, "key").withColumn(
        "place", F.row_number().over(window) - n_shared_non_empty
    )
    prefixes = workspace.store(
        ranked.filter("place <= spare").select("key", "doc_id", "weight"), "rarest"
    )
    leaders = (
        prefixes.groupBy("key")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("met"))
        .filter("met > 1")
    )
    return (
        prefixes.join(leaders.hint("rebalance"), "key")
        .select("leader", "doc_id", "weight")
        .distinct()
    )


def _emit_blocks(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Emit a row per non-empty block, and per empty block if the sketch has too few non-empty ones."""
    weights = np.diff(flatten_bytes(batch["text"])[1]) + _DOCUMENT_BYTES
    sketch_rows = []
    key_arrays = []
    non_empty_masks = []
    for doc_id, weight, shingles in zip(
        batch["doc_id"].to_pylist(), weights, similarity.shingle_sets(batch["text"])
    ):
        for band in similarity.bands(len(shingles)):
            keys, non_empty = similarity.blocks(shingles, band)
            spare = similarity.slack(len(shingles)) + 1 - np.count_nonzero(non_empty)
            emit_mask = non_empty | (spare > 0)
            sketch_rows.append((doc_id, weight, band, spare))
            key_arrays.append(keys[emit_mask])
            non_empty_masks.append(non_empty[emit_mask])
    metadata_cols = np.repeat(
        np.array(sketch_rows, np.int64).T, [len(keys) for keys in key_arrays], axis=1
    )
    return (
        *metadata_cols,
        np.concatenate(key_arrays).view(np.int64),
        np.concatenate(non_empty_masks),
    )


def _docs_without_larger_match(
    texts: DataFrame, similarity: Similarity, workspace: ScratchWorkspace
) -> DataFrame:
    """Return the ``doc_id`` of texts that share too few shingles with other components to match an equal-sized set.

    Matching a larger set needs even more overlap. One set in any pair is at least as large as the
    other, so no two of these documents match across components.
    """
    with ScratchWorkspace(texts.sparkSession, "shingles") as scratch:
        schema = "doc_id bigint, class bigint, size bigint, shingle bigint"
        shingles = scratch.store(
            map_slices(texts, partial(_emit_shingles, similarity), schema), "shingles"
        )
        salted = with_salt(shingles, "doc_id")
        shingle_stats = salted.groupBy("shingle").agg(
            F.expr("min(class) < max(class) AS crosses"), collect_salts()
        )
        flagged = salted.join(
            explode_salts(shingle_stats.filter("crosses")), ["shingle", "salt"], "left"
        )
        overlap_counts = flagged.groupBy("doc_id", "size").agg(
            F.count("crosses").alias("shared")
        )
        below_threshold = (
            f"shared * {100 + similarity.percent} < 2 * size * {similarity.percent}"
        )
        return workspace.store(
            overlap_counts.filter(below_threshold).select("doc_id"), "aloof"
        )


def _emit_shingles(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    shingle_sets = similarity.shingle_sets(batch["text"])
    sizes = [len(shingles) for shingles in shingle_sets]
    metadata_cols = np.repeat(
        [batch["doc_id"].to_numpy(), batch["class"].to_numpy(), sizes], sizes, axis=1
    )
    return *metadata_cols, np.concatenate(shingle_sets).view(np.int64)


def _compare_tile(similarity: Similarity, spanning: bool, tile: pa.Table) -> Columns:
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_pylist()
    pairs = list(
        similarity.links(tile["text"], tile["class"].to_numpy() if spanning else None)
    )
    return [doc_ids[right] for _, right in pairs], [doc_ids[left] for left, _ in pairs]
