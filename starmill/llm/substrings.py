"""Remove passages that occur more than once, by counting Rabin-Karp hashes of word windows.

The documents are shuffled once, into shards of bounded size. Each shard hashes all its windows and
sends the hashes to buckets, where they are counted. Repeated hashes are returned to the shards,
which merge the matching windows into intervals and remove them. Each hash is packed as eight bytes
without a position and sent at most twice per shard, so a passage that occurs in every document
doesn't create a hot bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from starmill.llm.arrays import (
    HashSet,
    to_list_array,
    merge_windows,
    run_offsets,
    to_struct_array,
)
from starmill.llm.frames import (
    group_by_shard,
    shard_count,
    shard_id,
    temp_column_name,
    with_fields,
)
from starmill.llm.hashing import SECOND_BASE, window_hashes
from starmill.llm.words import TokenizedBlock, blocks, map_blocks

SHARD_BYTES = 16 * 1024**2
_PACKED_HASHES_SCHEMA = "sender int, receiver int, hashes binary"
_REMOVAL_STATS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
)


def _pack_hashes(sender: int, receivers: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """Return one row per receiver, with its hashes packed into a single binary value."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order]
    offsets = run_offsets(receivers)
    buffers = [None, pa.py_buffer(8 * offsets), pa.py_buffer(hashes[order])]
    packs = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pa.table(
        {
            "sender": np.full(len(packs), sender, np.int32),
            "receiver": receivers[offsets[:-1]].astype(np.int32),
            "hashes": packs.cast(pa.binary()),
        }
    )


def _unpack_hashes(packs: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(packs["hashes"].to_pylist()), np.int64)


def _bucket_window_hashes(
    shard: int, column: pa.ChunkedArray, window: int, n_buckets: int
) -> pa.Table:
    """Bucket a shard's window hashes by a second hash, which widens the effective key."""
    hashes, receivers = [], []
    for _, texts in blocks(column):
        words = TokenizedBlock(texts)
        word_hashes = words.hashes()
        starts = words.windows(window)
        hashes.append(window_hashes(word_hashes, window)[starts])
        bucket_hashes = (
            window_hashes(word_hashes, window, SECOND_BASE)[starts].view(np.uint64)
            >> 32
        )
        receivers.append(
            (bucket_hashes * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))
        )
    hashes = np.concatenate(hashes)
    receivers = np.concatenate(receivers)
    order = np.argsort(hashes)
    hashes = hashes[order]
    receivers = receivers[order]
    first_two = np.ones(len(hashes), bool)
    first_two[2:] = (hashes[2:] != hashes[:-2]) | (receivers[2:] != receivers[:-2])
    return _pack_hashes(shard, receivers[first_two], hashes[first_two])


def _find_repeated_hashes(packs: pa.Table) -> pa.Table:
    """Find the hashes that occur more than once in a bucket and pack them by source shard."""
    hashes = _unpack_hashes(packs)
    sorted_hashes = np.sort(hashes)
    repeats = HashSet(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]).find(
        hashes
    )
    hash_counts = pc.binary_length(packs["hashes"]).to_numpy() // 8
    senders = np.repeat(packs["sender"].to_numpy(), hash_counts)
    return _pack_hashes(packs["receiver"][0].as_py(), senders[repeats], hashes[repeats])


def _remove_repeats_from_block(
    texts: list[bytes], repeated_hashes: HashSet, window: int
) -> pa.Array:
    """Return each text with its repeated windows removed, along with removal statistics."""
    words = TokenizedBlock(texts)
    starts = words.windows(window)
    starts = starts[repeated_hashes.find(window_hashes(words.hashes(), window)[starts])]
    starts, stops, doc_indices = merge_windows(starts, window, words.owners(starts))
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))

    # Remove each interval together with its trailing whitespace.
    byte_ranges = np.append(words.starts, len(words.data))[
        np.column_stack([starts, stops])
    ]
    byte_ranges -= words.origins[doc_indices, None]
    cleaned_texts = list(texts)
    for row in np.unique(doc_indices).tolist():
        boundaries = [
            0,
            *byte_ranges[offsets[row] : offsets[row + 1]].ravel().tolist(),
            None,
        ]
        cleaned_texts[row] = b"".join(
            texts[row][a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )
    doc_starts = words.firsts[doc_indices]
    stats = to_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(doc_indices, stops - starts, len(texts)).astype(np.int64),
        removed=to_list_array(
            to_struct_array(start=starts - doc_starts, stop=stops - doc_starts), offsets
        ),
    )
    return to_struct_array(
        kept=pa.array(cleaned_texts, pa.binary()).view(pa.string()), figures=stats
    )


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within one document. Repeats are detected on the input only, not on
    the cleaned text. Every row is returned with the formatting of its remaining ``text`` preserved,
    and with ``n_words``, ``n_removed`` and ``removed``, the maximal half-open intervals of word
    positions. These three overwrite columns of the same names; other columns pass through.

    A null text stays null and has no words, like an empty one. Ids are only used to spread copies
    of a text across shards, and may be null or duplicated. Duplicate rows count as repeats, so
    their windows are removed from every copy. Empty input gives empty output. The false positive
    rate per window is about 1e-13 at any corpus size, because the number of buckets grows with it.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    n_shards = shard_count(
        docs, docs.agg(F.sum(F.octet_length(text))).first()[0], shard_bytes
    )
    stats_col = temp_column_name()
    internal_names = [
        "text" if name == text else f"column_{n}" for n, name in enumerate(docs.columns)
    ]
    string_docs = docs.withColumn(text, F.col(text).cast("string"))
    sharded = string_docs.select("*", shard_id(n_shards, doc_id, text)).toDF(
        *internal_names, "shard"
    )

    def hash_shard(rows: pa.Table) -> pa.Table:
        return _bucket_window_hashes(
            rows["shard"][0].as_py(), rows["text"], window, n_shards
        )

    def remove_repeats(rows: pa.Table, packs: pa.Table) -> pa.Table:
        repeated_hashes = HashSet(_unpack_hashes(packs))
        result = map_blocks(
            lambda texts: _remove_repeats_from_block(texts, repeated_hashes, window),
            rows["text"],
        )
        cleaned_texts = pc.if_else(rows["text"].is_valid(), result.field("kept"), None)
        rows = rows.set_column(internal_names.index("text"), "text", cleaned_texts)
        return rows.append_column(stats_col, result.field("figures"))

    packed_hashes = group_by_shard(sharded).applyInArrow(
        hash_shard, _PACKED_HASHES_SCHEMA
    )
    packed_repeats = group_by_shard(packed_hashes, "receiver").applyInArrow(
        _find_repeated_hashes, _PACKED_HASHES_SCHEMA
    )
    schema = StructType(
        [
            *sharded.schema,
            StructField(stats_col, DataType.fromDDL(_REMOVAL_STATS_SCHEMA)),
        ]
    )
    result = (
        group_by_shard(sharded)
        .cogroup(group_by_shard(packed_repeats, "receiver"))
        .applyInArrow(remove_repeats, schema)
    )
    result = result.drop("shard").toDF(*docs.columns, stats_col)
    return with_fields(result, F.col(stats_col)).drop(stats_col)
