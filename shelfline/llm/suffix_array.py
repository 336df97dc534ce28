"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) of one shard of bytes.

Only the S-type suffixes (those smaller than their successor, about half) are sorted by comparing bytes.
One scan of the first-byte buckets then induces the position of each L-type suffix from its successor.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfline.llm.hashing import uint64_windows

_MAX_KEY_WIDTH = 128


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of non-empty ``data``, sorted by at least their first ``depth`` bytes."""
    is_s_type = _classify_suffix_types(data)
    s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type), depth)
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array = np.empty(len(data), np.intp)

    def fill_buckets(
        suffixes: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Write suffixes, already grouped by first byte, into their buckets starting at ``offsets``."""
        suffix_array[
            np.arange(len(suffixes))
            + np.repeat(offsets - (np.cumsum(counts) - counts), counts)
        ] = suffixes

    def induce(scanned: np.ndarray) -> None:
        """Insert the L-type predecessors of the scanned suffixes at their bucket heads."""
        predecessors = scanned[scanned > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        counts = np.bincount(data[predecessors], minlength=256)
        fill_buckets(
            predecessors[np.argsort(data[predecessors], kind="stable")],
            counts,
            bucket_heads,
        )
        bucket_heads[:] += counts

    s_counts = np.bincount(data[s_suffixes], minlength=256)
    fill_buckets(s_suffixes, s_counts, bucket_ends - s_counts)
    bucket_heads = bucket_ends - bucket_sizes
    induce(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        # A run of identical bytes advances the head of its own bucket during the scan.
        while cursor < (head := bucket_heads[byte]):
            induce(suffix_array[cursor:head])
            cursor = head
        induce(suffix_array[cursor : bucket_ends[byte]])
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one, capped at ``depth``.

    If a pair of adjacent suffixes extends the next pair by one equal leading byte, its LCP is derived
    from that pair's, so a long repeat is compared only once (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    prev_suffix = np.empty(size, np.intp)
    prev_suffix[suffix_array] = np.concatenate([[size], suffix_array[:-1]])
    is_reducible = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        data[:-1] == data.take(prev_suffix[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~np.append(is_reducible, False))
    neighbours = prev_suffix[irreducible]
    packed_bytes = uint64_windows(data, beyond=depth + 1)
    lengths = np.zeros(len(irreducible), np.intp)
    still_equal = np.arange(len(irreducible))
    for offset in range(0, depth, 8):
        diff_bits = (
            packed_bytes[irreducible[still_equal] + offset]
            ^ packed_bytes[neighbours[still_equal] + offset]
        )
        lengths[still_equal] += np.bitwise_count(~diff_bits & diff_bits - 1) // 8
        still_equal = still_equal[diff_bits == 0]
    match_ends = irreducible + np.minimum(
        lengths, size - np.maximum(irreducible, neighbours)
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(irreducible, prepend=-1)) - np.arange(size), depth
    )[suffix_array]


def _classify_suffix_types(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those where the first byte that differs from the leading byte is greater."""
    run_ends = np.flatnonzero(data[1:] != data[:-1])
    is_s_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes, breaking ties with progressively wider keys of a 4-byte group id plus the next bytes."""
    padded = np.concatenate([data, np.zeros(depth + _MAX_KEY_WIDTH, np.uint8)])
    # The sort is stable, so suffixes that tie because of the padding keep this order, shortest first.
    order = suffixes[::-1].copy()
    tied = np.arange(len(order))
    group_ids = np.zeros(len(order), np.intp)
    offset, width = 0, 16
    while len(tied) and offset < depth:
        keys = np.empty((len(tied), width), np.uint8)
        keys.view(">u4")[:, 0] = group_ids
        keys[:, 4:] = sliding_window_view(padded, width - 4)[order[tied] + offset]
        keys = keys.view(f"S{width}").ravel()
        sort_indices = np.argsort(keys, kind="stable")
        order[tied], keys = order[tied[sort_indices]], keys[sort_indices].view(
            np.uint64
        ).reshape(len(tied), -1)
        is_group_start = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_group_start)[still_tied]
        offset = offset + width - 4
        width = min(4 * width, _MAX_KEY_WIDTH)
    return order
