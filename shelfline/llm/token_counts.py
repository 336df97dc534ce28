"""Incremental token counts that stay current under edits without re-encoding whole documents.

A document is split into leaves at pre-token boundaries: between a non-whitespace character and a space
or line feed, or between a letter or digit and punctuation. No pre-token spans or looks across such a
boundary, so leaf counts are additive. A segment tree stores the character and token totals of each
subtree. An edit locates its leaves by the character sums, re-encodes only those, and updates their ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import accumulate, chain, pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import Columns, map_slices
from shelfline.llm.bpe import TreeBpe
from shelfline.llm.corpus import join_to_documents, select_texts

TREE_SCHEMA = "doc_id bigint, text string, n_tokens bigint, char_sums array<int>, token_sums array<int>"
LEAF_CHARS = 256

# (start, end, replacement), with offsets in code points and an exclusive end.
Edit = tuple[int, int, str]

_EDITED_TREE_SCHEMA = (
    f"{TREE_SCHEMA}, n_tokens_before bigint, n_edits bigint, n_recounted_chars bigint"
)
_SUMS_TYPE = pa.list_(pa.int32())
_TREE_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "char_sums": _SUMS_TYPE,
        "token_sums": _SUMS_TYPE,
    }
)

# All non-alphanumeric ASCII, plus common Chinese and Japanese punctuation.
_PUNCTUATION = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F、。！，：；？"
_BOUNDARY_PATTERN = re.compile(rf"\S[ \n]|[^\W_][{_PUNCTUATION}]")


def count_tokens(
    docs: DataFrame, ranks_file: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and a segment tree per row, to store or pass to :func:`apply_edits`.

    Rows are processed independently: duplicate rows and rows with a null id each get a result, and
    a null or empty text has zero tokens. No shuffle is required.
    """
    bpe_broadcast = docs.sparkSession.sparkContext.broadcast(
        TreeBpe.from_file(ranks_file)
    )
    return map_slices(
        select_texts(docs),
        lambda batch: _build_trees(bpe_broadcast.value, leaf_chars, batch).columns,
        TREE_SCHEMA,
    )


def count_and_edit(
    docs: DataFrame,
    propose_edits: Callable[[str], Iterable[Edit]],
    ranks_file: str,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Run :func:`count_tokens`, then :func:`apply_edits` with the edits ``propose_edits`` returns for each text.

    Each row gets only its own edits, whether its id is null, duplicated or unique. No shuffle is required.
    """
    bpe_broadcast = docs.sparkSession.sparkContext.broadcast(
        TreeBpe.from_file(ranks_file)
    )

    def build_and_update(batch: pa.RecordBatch) -> Columns:
        edits = [set(propose_edits(text)) for text in batch["text"].to_pylist()]
        return _update_trees(
            bpe_broadcast.value,
            leaf_chars,
            _build_trees(bpe_broadcast.value, leaf_chars, batch),
            edits,
        )

    return map_slices(select_texts(docs), build_and_update, _EDITED_TREE_SCHEMA)


def apply_edits(
    trees: DataFrame, edits: DataFrame, ranks_file: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply ``edits`` to ``trees``, adding ``n_tokens_before``, ``n_edits`` and ``n_recounted_chars``.

    An edit ``(doc_id, start, end, replacement)`` replaces the code points in ``[start, end)`` of the
    text as stored in ``trees``. Edits are applied in order of start, end and replacement, and one
    that overlaps earlier edits is clipped to the rest of its range. Ranges are also clipped to the
    text. A null replacement deletes the range. Edits are deduplicated, and those with a null bound
    or no matching document are ignored. Rows that share an id all get that id's edits.
    """
    bpe_broadcast = trees.sparkSession.sparkContext.broadcast(
        TreeBpe.from_file(ranks_file)
    )

    def update_batch(batch: pa.RecordBatch) -> Columns:
        edits = [
            [tuple(edit.values()) for edit in doc_edits or ()]
            for doc_edits in batch["edits"].to_pylist()
        ]
        return _update_trees(
            bpe_broadcast.value, leaf_chars, batch.drop_columns("edits"), edits
        )

    edit_struct = F.expr(
        "struct(bigint(start) AS start, bigint(end) AS end, coalesce(replacement, '') AS replacement)"
    )
    edits_by_doc = (
        edits.dropna(subset=["doc_id", "start", "end"])
        .groupBy("doc_id")
        .agg(F.collect_set(edit_struct).alias("edits"))
    )
    return map_slices(
        join_to_documents(trees.select(*_TREE_ARROW_SCHEMA.names), edits_by_doc),
        update_batch,
        _EDITED_TREE_SCHEMA,
    )


def _build_trees(
    bpe: TreeBpe, leaf_chars: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    leaves = [
        _split_into_leaves(text, leaf_chars) for text in batch["text"].to_pylist()
    ]
    token_counts = _count_leaf_tokens(bpe, list(chain.from_iterable(leaves)))
    bounds = pairwise(accumulate(map(len, leaves), initial=0))
    token_sums = [_subtree_sums(token_counts[start:end]) for start, end in bounds]
    char_sums = [_subtree_sums(list(map(len, doc_leaves))) for doc_leaves in leaves]
    columns = [
        batch["doc_id"],
        batch["text"],
        [sums[1] for sums in token_sums],
        char_sums,
        token_sums,
    ]
    return pa.record_batch(columns, schema=_TREE_ARROW_SCHEMA)


def _update_trees(
    bpe: TreeBpe,
    leaf_chars: int,
    trees: pa.RecordBatch,
    edits: Sequence[Collection[Edit]],
) -> Columns:
    edit_counts = np.array([len(doc_edits) for doc_edits in edits], np.int64)
    edited_indices = np.flatnonzero(edit_counts)
    recounted_chars = np.zeros_like(edit_counts)
    updated_rows = []
    for index, row in zip(edited_indices, trees.take(edited_indices).to_pylist()):
        tree = TokenCountTree(
            row["text"], row["char_sums"], row["token_sums"], bpe, leaf_chars
        )
        # Apply right to left so that the offsets of the remaining edits stay valid.
        recounted_chars[index] = sum(
            tree.replace(*edit)
            for edit in reversed(
                _clip_overlapping_edits(edits[index], len(row["text"]))
            )
        )
        updated_rows.append(row | tree.columns())
    take_indices = np.arange(len(trees))
    take_indices[edited_indices] = len(trees) + np.arange(len(edited_indices))
    updated_trees = pa.concat_batches(
        [trees, pa.RecordBatch.from_pylist(updated_rows, trees.schema)]
    ).take(take_indices)
    return *updated_trees.columns, trees["n_tokens"], edit_counts, recounted_chars


class TokenCountTree:
    """Segment tree for one document. Sums are in heap order: node 1 is the root and the second half holds the leaves."""

    def __init__(
        self,
        text: str,
        char_sums: list[int],
        token_sums: list[int],
        bpe: TreeBpe,
        leaf_chars: int,
    ) -> None:
        self._chars, self._tokens = char_sums, token_sums
        self._bpe, self._leaf_chars = bpe, leaf_chars
        bounds = accumulate(char_sums[len(char_sums) // 2 :], initial=0)
        self._leaves = [text[start:end] for start, end in pairwise(bounds)]

    def columns(self) -> dict:
        text = "".join(self._leaves)
        return {
            "text": text,
            "n_tokens": self._tokens[1],
            "char_sums": self._chars,
            "token_sums": self._tokens,
        }

    def replace(self, start: int, end: int, replacement: str) -> int:
        """Apply one edit and return the number of characters that were re-encoded.

        The region includes one character of context on each side, so its outer boundaries stay valid.
        """
        first, offset = self._find(start - 1)
        last, _ = self._find(end)
        old_region = "".join(self._leaves[first : last + 1])
        new_region = (
            old_region[: start - offset] + replacement + old_region[end - offset :]
        )
        leaves = _split_into_leaves(new_region, self._leaf_chars)
        token_counts = _count_leaf_tokens(self._bpe, leaves)
        if len(leaves) > last + 1 - first:
            self._regrow(slice(first, last + 1), leaves, token_counts)
        else:
            for index, leaf, count in zip_longest(
                range(first, last + 1), leaves, token_counts
            ):
                self._set(index, leaf or "", count or 0)
        return len(new_region)

    def _find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text."""
        position = min(max(position, 0), self._chars[1] - 1)
        node, offset = 1, 0
        while node < len(self._leaves):
            node *= 2
            if position >= offset + self._chars[node]:
                offset = offset + self._chars[node]
                node = node + 1
        return node - len(self._leaves), offset

    def _set(self, index: int, leaf: str, count: int) -> None:
        node = len(self._leaves) + index
        char_delta = len(leaf) - self._chars[node]
        token_delta = count - self._tokens[node]
        self._leaves[index] = leaf
        while node:
            self._chars[node] += char_delta
            self._tokens[node] += token_delta
            node //= 2

    def _regrow(
        self, replaced_range: slice, leaves: list[str], token_counts: list[int]
    ) -> None:
        """Rebuild the tree to fit more leaves, reusing the known token counts and dropping empty leaves."""
        leaves_with_counts = list(zip(self._leaves, self._tokens[len(self._leaves) :]))
        leaves_with_counts[replaced_range] = zip(leaves, token_counts)
        leaves, token_counts = zip(
            *((leaf, count) for leaf, count in leaves_with_counts if leaf)
        )
        self._chars, self._tokens = _subtree_sums(
            list(map(len, leaves))
        ), _subtree_sums(token_counts)
        self._leaves = [*leaves, *[""] * (len(self._chars) // 2 - len(leaves))]


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split at the first boundary after every ``leaf_chars`` characters; a short remainder joins the last leaf."""
    split_offsets = [0]
    while boundary := _BOUNDARY_PATTERN.search(
        text, split_offsets[-1] + leaf_chars, len(text) - leaf_chars // 2
    ):
        split_offsets.append(boundary.start() + 1)
    return [text[start:end] for start, end in pairwise([*split_offsets, len(text)])]


def _count_leaf_tokens(bpe: TreeBpe, leaves: list[str]) -> list[int]:
    return np.diff(bpe.encode(pa.array(leaves, pa.large_string()))[1]).tolist()


def _subtree_sums(values: Sequence[int]) -> list[int]:
    width = 1 << (len(values) - 1).bit_length()
    sums = [*[0] * width, *values, *[0] * (width - len(values))]
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _clip_overlapping_edits(edits: Iterable[Edit], text_length: int) -> list[Edit]:
    clipped, last_end = [], 0
    for start, end, replacement in sorted(edits):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        clipped.append((start, last_end, replacement))
    return clipped
