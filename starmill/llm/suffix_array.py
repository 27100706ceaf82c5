"""Build the suffix array and longest common prefix (LCP) array of a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, DCC 2009). The permuted LCP array follows
Kärkkäinen, Manzini and Puglisi (CPM 2009).
"""

from __future__ import annotations

import numpy as np

from starmill.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from starmill.llm.hashing import lanes

_UNFILLED = -1


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in sorted order, in linear time."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = np.frombuffer(data, np.uint8).astype(np.uint16) + 1
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a string terminated by a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)

    # One induced sort orders the leftmost S-type (LMS) substrings, regardless of seed order.
    sa = _induced_sort(symbols, is_s_type, lms[np.argsort(symbols[lms], kind="stable")])
    lms_indices = np.cumsum(is_lms, dtype=np.int32) - 1
    lms_order = lms_indices[sa[is_lms[sa]]]
    reduced = _rank_lms_substrings(symbols, lms, lms_order)
    if reduced[lms_order[-1]] < len(reduced) - 1:
        lms_order = _sort_suffixes(reduced)
    return _induced_sort(symbols, is_s_type, lms[lms_order])


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next one). The last suffix is S-type."""
    runs = run_offsets(symbols)
    values = symbols[runs[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], True), np.diff(runs))


def _rank_lms_substrings(
    symbols: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the reduced string of LMS substring ranks. Equal substrings share a rank."""
    lengths = np.diff(starts, append=starts[-1])[order] + 1
    starts = starts[order]
    differs = lengths[1:] != lengths[:-1]
    pairs = np.flatnonzero(~differs)
    left = concat_ranges(starts[pairs], lengths[pairs])
    right = left + np.repeat(starts[pairs + 1] - starts[pairs], lengths[pairs])
    mismatches = symbols[left] != symbols[right]
    differs[pairs] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[pairs])[:-1]
    )
    ranks = lengths_to_offsets(differs)
    reduced = np.empty(len(order), np.min_scalar_type(ranks[-1]))
    reduced[order] = ranks
    return reduced


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place sorted LMS seeds at their bucket tails, then induce L-type and S-type suffixes."""
    sizes = np.bincount(symbols)
    buckets = lengths_to_offsets(sizes)
    s_counts = np.bincount(symbols[is_s_type], minlength=len(sizes))
    type_counts = np.column_stack([sizes - s_counts, s_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(sizes)), type_counts)

    # Suffix 0 has no predecessor, so it is a safe placeholder for slots that the first pass skips.
    sa = np.where(is_s_slot, np.int32(0), np.int32(_UNFILLED))
    seed_counts = np.bincount(symbols[seeds], minlength=len(sizes))
    sa[concat_ranges(buckets[1:] - seed_counts, seed_counts)] = seeds
    _induce_pass(sa, buckets[:-1].copy(), np.roll(symbols * ~is_s_type, 1))
    sa[1:][is_s_slot[1:]] = _UNFILLED
    _induce_pass(sa[::-1], len(sa) - buckets[1:], np.roll(symbols * is_s_type, 1))
    return sa


def _induce_pass(sa: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray) -> None:
    """Scan ``sa`` and insert each suffix's predecessor at the head of its bucket.

    ``prev_symbols`` holds the predecessor's symbol, or 0 if this pass skips it. Slots up to the
    next unfilled one are final and independent, so they are processed as one vectorized block.
    """
    position, lookahead = 0, 1024
    while position < len(sa):
        block = sa[position : position + lookahead]
        gap = block.argmin()
        if block[gap] == _UNFILLED:
            block = block[:gap]
        position = position + len(block)
        lookahead = min(2 * len(block) + 1024, 1 << 16)
        symbols = prev_symbols.take(block)
        indices = symbols.nonzero()[0]
        if len(indices):
            indices = indices[symbols[indices].argsort(kind="stable")]
            symbols = symbols[indices]
            runs = run_offsets(symbols)
            bucket_ids = symbols[runs[:-1]].astype(np.intp)
            counts = runs[1:] - runs[:-1]
            slots = (heads[bucket_ids] - runs[:-1]).repeat(counts) + np.arange(
                len(indices)
            )
            sa[slots] = block[indices] - 1
            heads[bucket_ids] += counts


def permuted_lcp_array(data: bytes, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in suffix array ``sa``, in text order.

    When both suffixes are preceded by the same byte, the value is the previous value minus one.
    Only the remaining (irreducible) values are computed directly, comparing eight bytes at a time.
    """
    size = len(data)
    previous = np.full(size, size)
    previous[sa[1:]] = sa[:-1]
    prev_bytes = np.append(np.int16(-1), np.frombuffer(data, np.uint8))
    starts = np.flatnonzero(
        (prev_bytes[:-1] != prev_bytes[previous]) | (previous == size)
    )

    ends = np.zeros(size, np.int64)
    lane_at = lanes(data)
    left, right = starts, previous[starts]
    while len(starts):
        difference = lane_at[left] ^ lane_at[right]
        equal_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
        equal_bytes = np.minimum(equal_bytes, size - np.maximum(left, right))
        ends[starts] = left + equal_bytes
        full_match = equal_bytes == 8
        starts = starts[full_match]
        left = left[full_match] + 8
        right = right[full_match] + 8
    return np.maximum.accumulate(ends) - np.arange(size)
