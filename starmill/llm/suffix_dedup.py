"""Exact substring deduplication using per-shard suffix arrays.

There is no global suffix array, so identical substrings must be colocated in one shard. Each
minimum-length window selects a content-defined substring as its *anchor*, so identical windows
have identical anchors. Windows with a unique anchor cannot be duplicates. The rest are merged into
candidate *passages* and shuffled by *anchor group* (the ``home`` column). A suffix array over each
shard then finds the actual duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    to_list_array,
    merge_windows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from starmill.llm.frames import (
    group_by_shard,
    digest,
    join_lookup,
    shard_count,
    shard_id,
    materialize,
    materialize_with_metrics,
    utf8,
)
from starmill.llm.hashing import BASE, hash_slices, lanes
from starmill.llm.suffix_array import permuted_lcp_array, suffix_array
from starmill.llm.words import blocks
from starmill.operators.combine import union_all

SHARD_BYTES = 4 * 1024**2
ANCHOR_GROUP_BYTES = 256 * 1024
# Texts of any length are processed in overlapping chunks of this many windows.
_CHUNK_BYTES = 16 * 1024
# Anchors at or below this frequency are grouped with their neighbours to avoid splitting passages.
_RARE_THRESHOLD = 8
_SPANS_SCHEMA = "key binary, spans array<struct<start: long, stop: long>>"


def _split_into_chunks(docs: DataFrame, text: str, length: int) -> DataFrame:
    """Split texts into overlapping chunks, keyed by text digest (``key``) and offset (``stretch``)."""
    texts = docs.select(utf8(text).alias("content")).filter(
        F.length("content") >= length
    )
    starts = F.sequence(F.lit(0), F.length("content") - length, F.lit(_CHUNK_BYTES))
    content = F.substring("content", F.col("stretch") + 1, _CHUNK_BYTES + length - 1)
    return (
        texts.withColumn("key", digest(F.col("content")))
        .withColumn("stretch", F.explode(starts))
        .select("key", "stretch", content.alias("content"), F.lit(1).alias("copies"))
    )


def _find_anchor_runs(
    texts: list[bytes], length: int, width: int
) -> tuple[np.ndarray, dict]:
    """Return the text index and columns for each run of windows sharing a ``width``-byte anchor."""
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    num_candidates = length - width + 1

    # A window's anchor is its minimizer: it starts at the leftmost position with the lowest hash.
    hashes = (lanes(data)[:-1] << 8 * max(8 - width, 0)) * BASE
    hashes &= 0xFFFFFFFF00000000
    hashes |= np.arange(len(data), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step

    starts = np.union1d(run_offsets(hashes)[:-1], offsets[:-1])
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[text_ids + 1]
    starts = starts[in_bounds]
    text_ids = text_ids[in_bounds]
    anchor_starts = (hashes[starts] & 0xFFFFFFFF).astype(np.int64)
    anchors = hash_slices(data, anchor_starts, anchor_starts + width)

    runs = run_offsets(anchors, text_ids)
    run_starts = runs[:-1]
    text_ids = text_ids[runs[:-1]]
    stops = np.minimum(
        np.append(starts, len(data))[runs[1:]], offsets[text_ids + 1] - length + 1
    )
    return text_ids, {
        "start": (starts[run_starts] - offsets[text_ids]).astype(np.int32),
        "stop": (stops - offsets[text_ids]).astype(np.int32),
        "anchor": anchors[run_starts],
        "seen": np.diff(runs),
    }


def _collapse_periodic_runs(
    texts: list[bytes], length: int, text_ids: np.ndarray, runs: dict
) -> tuple[np.ndarray, dict]:
    """Deduplicate runs with full-window anchors, keeping the first per text and anchor.

    A periodic text would otherwise be shuffled as one row per window. Instead, one run covering
    the whole text is added, so that the suffix array can find its internal repeats.
    """
    order = np.lexsort((runs["anchor"], text_ids))
    first_runs = order[run_offsets(text_ids[order], runs["anchor"][order])[:-1]]
    periodic_ids = np.unique(np.delete(text_ids, first_runs))
    offsets = lengths_to_offsets([len(text) for text in texts])
    full_runs = {
        "start": np.zeros(len(periodic_ids), np.int32),
        "stop": (np.diff(offsets)[periodic_ids] - length + 1).astype(np.int32),
        "anchor": hash_slices(
            b"".join(texts), offsets[periodic_ids], offsets[periodic_ids + 1]
        ),
        "seen": np.full(len(periodic_ids), 2),
    }
    merged = {
        name: np.append(values[first_runs], full_runs[name])
        for name, values in runs.items()
    }
    return np.append(text_ids[first_runs], periodic_ids), merged


def _find_anchors(chunks: DataFrame, length: int, width: int) -> DataFrame:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch["content"]):
                text_ids, runs = _find_anchor_runs(texts, length, width)
                if width == length:
                    text_ids, runs = _collapse_periodic_runs(
                        texts, length, text_ids, runs
                    )
                runs["seen"] *= batch["copies"].to_numpy()[start + text_ids]
                keys = {
                    name: batch[name].take(start + text_ids)
                    for name in ("key", "stretch")
                }
                yield pa.record_batch(keys | runs)

    schema = "key binary, stretch int, start int, stop int, anchor long, seen long"
    return chunks.mapInArrow(extract_anchors, schema)


def _merge_adjacent_runs(
    runs: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge adjacent runs that satisfy ``can_merge``. Starts and stops must both be ascending."""

    def is_boundary(left: Column, right: Column) -> Column:
        return ~can_merge(left, right).eqNullSafe(True)

    first_runs = F.filter(
        runs, lambda run, index: is_boundary(F.get(runs, index - 1), run)
    )
    last_runs = F.filter(
        runs, lambda run, index: is_boundary(run, F.get(runs, index + 1))
    )
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("stop", last.stop)
    )


def _find_candidate_passages(chunks: DataFrame, length: int, width: int) -> DataFrame:
    """Return passages with repeated anchors. ``copies`` counts occurrences of the source text."""

    def is_contiguous_in_group(left: Column, right: Column) -> Column:
        return (left.stop == right.start) & (left.home == right.home)

    runs = materialize(_find_anchors(chunks, length, width))
    anchor_groups = materialize(
        runs.groupBy("anchor")
        .agg(
            F.sum("seen").alias("seen"),
            F.min(F.xxhash64("key", "stretch")).alias("leader"),
        )
        .filter("seen > 1")
        .selectExpr("anchor", f"if(seen <= {_RARE_THRESHOLD}, leader, anchor) AS home")
    )
    runs_by_chunk = (
        runs.join(anchor_groups, "anchor")
        .groupBy("key", "stretch")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop", "home"))).alias("runs")
        )
        .withColumn("runs", _merge_adjacent_runs(F.col("runs"), is_contiguous_in_group))
    )
    distinct_chunks = chunks.groupBy("key", "stretch").agg(
        F.first("content").alias("content"), F.sum("copies").alias("copies")
    )
    return (
        distinct_chunks.join(runs_by_chunk, ["key", "stretch"])
        .select("key", "stretch", "content", "copies", F.inline("runs"))
        .selectExpr(
            "key",
            "stretch + start AS offset",
            "home",
            f"substring(content, start + 1, stop - start + {length - 1}) AS content",
            "copies",
        )
    )


def _search_shard(passages: pa.Table, length: int) -> pa.Table:
    """Return each passage's maximal spans covered by substrings repeated within the shard."""
    texts = passages["content"].to_pylist()
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    sa = suffix_array(data)
    substring_ids = np.cumsum(permuted_lcp_array(data, sa)[sa] < length)

    # Count each suffix once per copy of its passage, unless its window extends past the passage.
    counts = np.repeat(
        passages["copies"].to_numpy().clip(max=2).astype(np.int8), np.diff(offsets)
    )
    counts[concat_ranges(offsets[1:] - length + 1, np.full(len(texts), length - 1))] = 0
    counts = counts[sa]
    starts = np.sort(
        sa[(counts > 0) & (np.bincount(substring_ids, counts) > 1)[substring_ids]]
    )
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    starts, stops, text_ids = merge_windows(starts, length, text_ids)
    spans = to_struct_array(
        start=starts - offsets[text_ids], stop=stops - offsets[text_ids]
    )
    runs = run_offsets(text_ids)
    keys = passages["key"].take(text_ids[runs[:-1]])
    return pa.table({"key": keys, "spans": to_list_array(spans, runs)})


def _find_repeated_spans(
    chunks: DataFrame, length: int, widths: list[int], shard_bytes: int, home_bytes: int
) -> DataFrame:
    """Return the ``key`` and maximal repeated ``spans`` of each text that contains duplicates.

    A common phrase that occurs in many contexts skews its anchor group. Passages in groups larger
    than ``home_bytes`` are searched recursively with the next anchor width in ``widths``. The last
    width is the full window, where equal anchors imply equal windows.
    """
    key = digest(F.col("content"))
    size = F.sum(F.length("content"))
    passages = materialize(_find_candidate_passages(chunks, length, widths[0]))
    passage_counts = passages.groupBy("home", "content").agg(
        F.sum("copies").alias("copies")
    )
    distinct, metrics = materialize_with_metrics(
        passage_counts.withColumn("key", key), size=size
    )

    span_dfs = []
    if next_widths := widths[1:]:
        group_sizes = distinct.groupBy("home").agg(size.alias("size"))
        hot_keys, skew_metrics = materialize_with_metrics(
            group_sizes.filter(F.col("size") > home_bytes)
        )
        if skew_metrics["rows"]:
            skewed = distinct.join(hot_keys, "home", "left_semi").withColumn(
                "stretch", F.lit(0)
            )
            span_dfs.append(
                _find_repeated_spans(
                    skewed, length, next_widths, shard_bytes, home_bytes
                )
            )
            distinct = distinct.join(hot_keys, "home", "left_anti")
    shard = shard_id(shard_count(distinct, metrics["size"], shard_bytes), "home")
    shards = group_by_shard(distinct.withColumn("shard", shard))
    span_dfs.append(
        shards.applyInArrow(lambda table: _search_shard(table, length), _SPANS_SCHEMA)
    )

    shifted = F.expr(
        "transform(spans, s -> (s.start + offset AS start, s.stop + offset AS stop))"
    )
    # Sorting starts and stops independently preserves byte coverage and eliminates nested spans.
    return (
        passages.select("key", "offset", key.alias("passage"))
        .join(union_all(span_dfs).toDF("passage", "spans"), "passage")
        .groupBy("key")
        .agg(F.flatten(F.collect_list(shifted)).alias("spans"))
        .selectExpr(
            "key", "sort_array(spans.start) AS start", "sort_array(spans.stop) AS stop"
        )
        .select("key", F.arrays_zip("start", "stop").alias("spans"))
        .withColumn(
            "spans",
            _merge_adjacent_runs(
                F.col("spans"), lambda left, right: left.stop >= right.start
            ),
        )
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), None]
        return b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        map(strip_spans, texts.to_pylist(), removed.to_pylist()), pa.binary()
    )


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    *,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    home_bytes: int = ANCHOR_GROUP_BYTES,
) -> DataFrame:
    """Remove every byte covered by a duplicated substring of ``length`` UTF-8 bytes.

    Matches never cross document boundaries. All occurrences are removed, including overlapping
    ones within a document. Duplicates are detected on the input only; the output is not rechecked.
    Every row is returned with ``removed`` (the maximal half-open byte intervals) and ``kept`` (the
    remaining bytes, as binary because a span may split a multibyte character). Both overwrite
    existing columns of the same name; other columns pass through.

    Null text is treated as empty. No ID column is used, so duplicate rows match each other and
    their substrings are removed from every copy. Empty input produces empty output.
    ``shard_bytes`` and ``home_bytes`` limit per-task memory and do not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    widths = sorted({max(length // 3, min(length, 8)), length - length // 12, length})
    spans = _find_repeated_spans(
        _split_into_chunks(docs, text, length), length, widths, shard_bytes, home_bytes
    )
    joined, lookup_col = join_lookup(docs, digest(utf8(text)), materialize(spans))
    removed = F.coalesce(F.col(lookup_col).spans, F.array())
    remaining_bytes = F.arrow_udf(_remove_spans, "binary")(utf8(text), removed)
    return joined.withColumns({"kept": remaining_bytes, "removed": removed}).drop(
        lookup_col
    )
