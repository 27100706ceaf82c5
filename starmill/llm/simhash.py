"""Group near-duplicate documents by SimHash, using a byte-position index with a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Each
is indexed under every (position, byte), shared posting lists are counted per pair, and pairs that
reach the minimum are verified. A single index over the corpus would have only 2,048 posting lists,
with quadratically many pairs. It is therefore partitioned into buckets (*cells*) of fingerprints
that match on the bits of a mask. The masks are chosen so that every close pair shares a bucket,
and oversized buckets are split further.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import concat_ranges, run_offsets
from starmill.llm.frames import (
    group_by_shard,
    digest,
    shard_count,
    shard_id,
    temp_column_name,
    materialize,
    materialize_with_metrics,
    utf8,
)
from starmill.llm.hashing import hash_slices
from starmill.llm.words import WHITESPACE_TO_SPACE_LOWER, TokenizedBlock, map_blocks
from starmill.operators.combine import join_summary, disable_broadcast, union_all
from starmill.operators.components import connected_components

MAX_BUCKET_SIZE = 256
_SHARD_ROWS = 8192
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _compute_fingerprints(texts: list[bytes], shingle: int) -> pa.Array:
    words = TokenizedBlock(texts, WHITESPACE_TO_SPACE_LOWER)
    data, offsets = words.joined()
    shingle_counts = np.maximum(words.window_counts(shingle), words.counts > 0)
    starts = concat_ranges(words.firsts[:-1], shingle_counts)
    stops = starts + np.repeat(np.minimum(words.counts, shingle), shingle_counts)
    hashes = hash_slices(data, offsets[starts], offsets[stops] - 1)

    # Deriving bit counts from byte histograms takes an eighth of the passes of counting each bit.
    row_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(row_offsets + values, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_BITS
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(bits.ravel().view(np.int64))


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column.

    Text is split on ASCII whitespace, with A to Z lowercased. Every ``shingle`` consecutive
    words, or all of them if there are fewer, are joined by a space and hashed with XXH64. A bit
    is set if it is set in over half of the hashes. A text that is null or has no words gives 0.
    """
    if shingle < 1:
        raise ValueError("shingle must be at least 1")

    @F.arrow_udf("long")
    def fingerprint(column: pa.Array) -> pa.Array:
        return map_blocks(lambda texts: _compute_fingerprints(texts, shingle), column)

    return fingerprint(text)


def _refine_mask(mask: int, distance: int, n_matching: int) -> list[int]:
    """Extend ``mask`` with each combination of ``n_matching`` parts of its unmasked bits.

    The bits are split into ``distance + n_matching`` parts, so a close pair matches in at least
    ``n_matching`` of them.
    """
    bits = np.int64(1) << np.arange(64)
    parts = np.array_split(bits[bits & mask == 0], distance + n_matching)
    return sorted(
        {
            mask | int(np.concatenate(subset).sum())
            for subset in combinations(parts, n_matching)
        }
    )


def _bucket_fingerprints(
    fingerprints: DataFrame, distance: int, cell_size: int
) -> tuple[DataFrame, int]:
    """Assign fingerprints to buckets of 2 to ``max(cell_size, 2**distance)`` members.

    Return a DataFrame of ``fingerprint``, ``mask`` and ``cell``, and its row count.
    """

    @F.udf(returnType="array<long>", useArrow=True)
    def refine_mask_udf(mask: int) -> list[int]:
        return _refine_mask(mask, distance, 1)

    masks = F.lit(_refine_mask(0, distance, 2))
    members = fingerprints
    finalized = []
    total_rows = 0
    within_limit = F.col("count") <= max(cell_size, 2**distance)
    while True:
        members = members.select(
            "fingerprint", F.explode(masks.cast("array<long>")).alias("mask")
        )
        members = members.withColumn("cell", F.expr("fingerprint & mask"))
        bucket_sizes, metrics = materialize_with_metrics(
            members.groupBy("mask", "cell").count().filter("count > 1"),
            settled=F.sum(F.when(within_limit, F.col("count"))),
            crowded=F.count_if(~within_limit),
        )
        with_sizes = disable_broadcast(members).join(bucket_sizes, ["mask", "cell"])
        total_rows += metrics["settled"] or 0
        if not metrics["crowded"]:
            return union_all([*finalized, with_sizes]).drop("count"), total_rows
        with_sizes = materialize(with_sizes)
        finalized.append(with_sizes.filter(within_limit))
        masks = refine_mask_udf("mask")
        members = with_sizes.filter(~within_limit)


def _find_close_pairs(
    buckets: pa.Table, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the fingerprint pairs within Hamming distance ``distance`` in each bucket of a shard."""
    buckets = buckets.sort_by([("mask", "ascending"), ("cell", "ascending")])
    fingerprints, masks, values = (
        buckets[name].to_numpy() for name in ("fingerprint", "mask", "cell")
    )
    bucket_offsets = run_offsets(masks, values)
    bucket_ids = np.repeat(np.arange(len(bucket_offsets) - 1), np.diff(bucket_offsets))

    # Fully masked bytes always match and can be skipped, but a pair must still share a posting list.
    min_matches = 8 - distance
    fully_masked = masks.view(np.uint8).reshape(-1, 8) == 0xFF
    implied_matches = fully_masked & (fully_masked.cumsum(axis=1) < min_matches)
    rows, positions = np.nonzero(~implied_matches)
    terms = (bucket_ids[rows] * 8 + positions) * 256 + fingerprints.view(np.uint8)[
        rows * 8 + positions
    ]
    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    list_offsets = run_offsets(terms[order])

    next_indices = np.arange(1, len(postings) + 1)
    pair_counts = np.repeat(list_offsets[1:], np.diff(list_offsets)) - next_indices
    pair_keys = (
        np.repeat(postings, pair_counts) * len(fingerprints)
        + postings[concat_ranges(next_indices, pair_counts)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(pairs, len(fingerprints))
    is_candidate = match_counts + implied_matches.sum(axis=1)[left] >= min_matches
    left = fingerprints[left[is_candidate]]
    right = fingerprints[right[is_candidate]]
    verified = np.bitwise_count((left ^ right).view(np.uint64)) <= distance
    return left[verified], right[verified]


def _spanning_forest_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce the edges to at most one per node while preserving the connected components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = nodes != nodes[roots]
    return pa.table({"a": nodes[non_root], "b": nodes[roots[non_root]]})


def fingerprint_components(
    fingerprints: DataFrame, distance: int = 2, cell_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has a near-duplicate, with its ``component``."""
    if not 0 <= distance <= 7:
        raise ValueError(
            "distance must be from 0 to 7, or no shared byte is guaranteed"
        )
    buckets, n_rows = _bucket_fingerprints(fingerprints, distance, cell_size)
    shard = shard_id(shard_count(buckets, n_rows, _SHARD_ROWS), "mask", "cell")
    edges = group_by_shard(buckets.withColumn("shard", shard)).applyInArrow(
        lambda shard: _spanning_forest_edges(*_find_close_pairs(shard, distance)),
        "a long, b long",
    )
    return connected_components(edges).toDF("fingerprint", "component")


def _with_components(
    fingerprints: DataFrame, rank: Column, distance: int, cell_size: int
) -> DataFrame:
    """Deduplicate by ``fingerprint``, adding its minimum rank (``least``) and ``component``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("least"))
    )
    joined = distinct.join(
        fingerprint_components(distinct, distance, cell_size), "fingerprint", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 2,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    cell_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected if their :func:`simhash` fingerprints differ in at most ``distance``
    bits. Null and empty texts have the fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. Null ids are ignored when choosing ``component_id``, so it is null only if
    all ids in the group are null. Other columns are ignored, and empty input gives empty output.
    ``cell_size`` limits the bucket size, and so the work per fingerprint, without changing the
    result.
    """
    fingerprints = materialize(
        docs.select(doc_id, simhash(text, shingle)).toDF("id", "fingerprint")
    )
    members = materialize(
        _with_components(fingerprints, F.col("id"), distance, cell_size)
    )
    component_ids = members.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    labelled_members = join_summary(members, component_ids, "component")
    return fingerprints.join(labelled_members, "fingerprint").select(
        F.col("id").alias(doc_id), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 2,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    cell_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by a digest of the text, and
    arbitrarily among rows with the same id and text.
    """
    join_key = temp_column_name()
    row_key = F.struct(
        F.col(doc_id).isNull().alias("unnamed"),
        F.col(doc_id).alias("id"),
        digest(utf8(text)).alias("digest"),
    )
    fingerprints = docs.select(row_key, simhash(text, shingle)).toDF(
        "identity", "fingerprint"
    )
    members = _with_components(fingerprints, F.col("identity"), distance, cell_size)
    keys_to_keep = materialize(
        members.groupBy("component")
        .agg(F.min("least").alias(join_key))
        .select(join_key)
    )
    return (
        docs.withColumn(join_key, row_key)
        .dropDuplicates([join_key])
        .join(keys_to_keep, join_key)
        .drop(join_key)
    )
