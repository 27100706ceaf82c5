"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of (shingle, offset) pairs. A document
contains the window if a slice of the same length matches enough of those pairs. If ``needed`` of
``n`` pairs must match, then any subset of ``n - needed + 1`` includes at least one match. The join
therefore uses only that many: the *prefix* of the window's shingles, sorted by ascending corpus
frequency. This keeps common phrases from generating candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from starmill.llm.frames import (
    digest,
    join_lookup,
    temp_column_name,
    materialize,
    materialize_with_metrics,
    utf8,
)
from starmill.llm.hashing import window_hashes
from starmill.llm.words import (
    ALPHANUMERIC_LOWER,
    TokenizedBlock,
    blocks,
    map_blocks,
    word_count,
)
from starmill.operators.combine import disable_broadcast

# Maximum size of the broadcast prefilter in bits (32 MiB), regardless of benchmark size.
PREFILTER_BITS = 2**28
_PREFILTER_BITS_PER_SHINGLE = 1024


def _item_windows(texts: list[bytes], window: int, shingle: int) -> pa.Array:
    """Return the ``words`` and hashed ``shingles`` of every window in each benchmark item."""
    words = TokenizedBlock(texts, ALPHANUMERIC_LOWER)
    window_counts = np.maximum(words.window_counts(window), words.counts > 0)
    starts = concat_ranges(words.firsts[:-1], window_counts)
    sizes = np.repeat(np.minimum(words.counts, window), window_counts)
    widths = np.minimum(sizes, shingle)
    shingle_counts = sizes - widths + 1

    positions = concat_ranges(starts, shingle_counts)
    widths = widths.repeat(shingle_counts)
    word_hashes = words.hashes()
    hashes = np.empty(len(positions), np.int64)
    for width in np.unique(widths).tolist():
        hashes[widths == width] = window_hashes(word_hashes, width)[
            positions[widths == width]
        ]
    windows = to_struct_array(
        words=to_list_array(
            words.spellings(concat_ranges(starts, sizes)), lengths_to_offsets(sizes)
        ),
        shingles=to_list_array(hashes, lengths_to_offsets(shingle_counts)),
    )
    return to_list_array(windows, lengths_to_offsets(window_counts))


def _windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Explode benchmark items into sliding windows. Identical windows share a ``window_id``."""

    @F.arrow_udf("array<struct<words: array<binary>, shingles: array<long>>>")
    def extract_windows(column: pa.Array) -> pa.Array:
        return map_blocks(lambda texts: _item_windows(texts, window, shingle), column)

    window_text = F.array_join(F.col("words").cast("array<string>"), " ")
    return items.select("item", F.inline(extract_windows("text"))).withColumn(
        "window_id", digest(window_text)
    )


def _build_prefilter(
    shingles: DataFrame, expected_count: int, max_bits: int
) -> Broadcast:
    """Build and broadcast a size-capped, single-hash Bloom filter of the given shingles.

    The filter only reduces join input. If a benchmark exceeds its capacity, the extra false
    positives slow the job down but do not affect the result.
    """
    num_bits = 1 << max(
        min(expected_count * _PREFILTER_BITS_PER_SHINGLE, max_bits).bit_length() - 1, 6
    )
    slot_masks = (
        shingles.groupBy(F.expr(f"(shingle & {num_bits - 1}) >> 6").alias("slot"))
        .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits"))
        .toArrow()
    )
    prefilter = np.zeros(num_bits // 64, np.int64)
    prefilter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(prefilter)


def _iter_candidate_shingles(
    column: pa.Array, widths: list[int], prefilter: np.ndarray
) -> Iterator[tuple[int, TokenizedBlock, np.ndarray, np.ndarray]]:
    """Yield the shingles that pass the prefilter, for each block and shingle width.

    Each tuple holds the block's first row index, its words, and the shingle positions and hashes.
    """
    for first_row, texts in blocks(column):
        words = TokenizedBlock(texts, ALPHANUMERIC_LOWER)
        word_hashes = words.hashes()
        for width in widths:
            hashes = window_hashes(word_hashes, width)
            positions = np.flatnonzero(
                prefilter[hashes >> 6 & len(prefilter) - 1] >> (hashes & 63) & 1
            )
            positions = positions[
                positions + width <= words.firsts[words.owners(positions) + 1]
            ]
            yield first_row, words, positions, hashes[positions]


def _count_shingles(
    texts: DataFrame, widths: list[int], prefilter: Broadcast
) -> DataFrame:
    """Compute the corpus frequency of each shingle that passes the prefilter."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                hashes
                for *_, hashes in _iter_candidate_shingles(
                    batch["text"], widths, prefilter.value
                )
            ]
            if candidates:
                shingles, counts = np.unique(
                    np.concatenate(candidates), return_counts=True
                )
                yield pa.record_batch({"shingle": shingles, "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "shingle long, count long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))


def _select_prefix_shingles(
    windows: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select the prefix shingles of each distinct window, dropping those not in the corpus."""
    threshold = F.lit(containment).cast("decimal(10, 9)")
    window_shingles = windows.select(
        "window_id",
        "words",
        F.size("shingles").alias("size"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window_id", "words", "size")
        .agg(F.sort_array(F.collect_set(sort_key)).alias("by_rarity"))
        .withColumn("needed", F.ceil(F.col("size") * threshold).cast("int"))
        .selectExpr("*", "inline(slice(by_rarity, 1, size - needed + 1))")
        .filter("frequency > 0")
        .drop("by_rarity", "frequency")
    )


def _build_probes(
    texts: DataFrame, widths: list[int], prefilter: Broadcast, window: int
) -> DataFrame:
    """Return each candidate shingle in the corpus with the context words a window could span."""

    def iter_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, words, positions, hashes in _iter_candidate_shingles(
                batch["text"], widths, prefilter.value
            ):
                doc_indices = words.owners(positions)
                starts = np.maximum(positions - window + 1, words.firsts[doc_indices])
                sizes = (
                    np.minimum(positions + window, words.firsts[doc_indices + 1])
                    - starts
                )
                context = to_list_array(
                    words.spellings(concat_ranges(starts, sizes)),
                    lengths_to_offsets(sizes),
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(first_row + doc_indices),
                        "length": words.counts[doc_indices],
                        "shingle": hashes,
                        "position": positions - words.firsts[doc_indices],
                        "before": positions - starts,
                        "context": context,
                    }
                )

    schema = "key binary, length long, shingle long, position long, before long"
    return texts.mapInArrow(iter_probes, f"{schema}, context array<binary>")


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``key``, ``window_id``, ``start`` and ``stop`` of each verified window match."""
    is_long_enough = F.expr("length >= size(words)")
    is_in_bounds = F.expr(
        "position >= offset AND position - offset + size(words) <= length"
    )
    width = F.size("words") - F.col("size") + 1
    matching_positions = F.filter(
        F.sequence(F.lit(1), "size"),
        lambda pos: F.slice("facing", pos, width) == F.slice("words", pos, width),
    )
    return (
        disable_broadcast(probes)
        .join(prefixes, "shingle")
        .filter(is_long_enough & is_in_bounds)
        .selectExpr(
            "*",
            "slice(context, greatest(before - offset, 0) + 1, size(words)) AS facing",
        )
        .filter(
            (F.col("facing") == F.col("words"))
            | (F.size(matching_positions) >= F.col("needed"))
        )
        .selectExpr(
            "key",
            "window_id",
            "position - offset AS start",
            "start + size(words) AS stop",
        )
    )


def _positions_to_intervals(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal half-open intervals."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )


def _aggregate_matches(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate matches per text into a matched word count, intervals and benchmark item ids."""
    hit_ranges = F.expr(
        "transform(collect_set((start, stop)), s -> sequence(s.start, s.stop - 1))"
    )
    coverage = (
        occurrences.groupBy("key")
        .agg(F.sort_array(F.array_distinct(F.flatten(hit_ranges))).alias("positions"))
        .select(
            "key",
            F.size("positions").cast("long"),
            _positions_to_intervals(F.col("positions")),
        )
        .toDF("key", "n_hit", "hits")
    )
    matched_items = (
        occurrences.select("key", "window_id")
        .distinct()
        .join(windows, "window_id")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    )
    return coverage.join(matched_items, "key")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    *,
    shingle: int = 3,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    screen_bits: int = PREFILTER_BITS,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window`` consecutive words of an item, or all words of a shorter item. It matches
    where at least a ``containment`` fraction of its shingles appear at their offsets. The default
    requires an exact match; a lower threshold also finds passages with substituted words.

    Returns every input row with ``n_words``, ``n_hit``, ``hits`` (the maximal half-open intervals
    of word positions), the sorted ``item_ids`` and ``contaminated``. These overwrite columns of the
    same names; other columns pass through. Null and empty texts have no words. Items with a null id
    still match but are omitted from ``item_ids``, and duplicate items are listed once. No document
    id is read, so duplicate rows get identical results. An empty benchmark produces no matches, and
    an empty corpus produces no rows.
    """
    if window < 1 or shingle < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window and shingle must be at least 1, and containment in (0, 1]"
        )
    items = benchmark.select(item_id, utf8(item_text)).toDF("item", "text")
    texts = docs.select(digest(utf8(text)), utf8(text)).toDF("key", "text")
    windows, metrics = materialize_with_metrics(
        _windows(items, window, shingle),
        widths=F.collect_set(F.size("words") - F.size("shingles") + 1),
    )
    widths = list(metrics["widths"])
    item_shingles = windows.select(F.explode("shingles").alias("shingle"))
    frequencies = materialize(
        _count_shingles(
            texts, widths, _build_prefilter(item_shingles, metrics["rows"], screen_bits)
        )
    )
    prefixes = materialize(_select_prefix_shingles(windows, frequencies, containment))
    probes = _build_probes(
        texts, widths, _build_prefilter(prefixes, metrics["rows"], screen_bits), window
    )
    hits = materialize(
        _aggregate_matches(materialize(_find_occurrences(probes, prefixes)), windows)
    )

    word_count_col = temp_column_name()
    docs_with_counts = docs.withColumn(
        word_count_col, word_count(text, ALPHANUMERIC_LOWER)
    )
    joined, match_col = join_lookup(docs_with_counts, digest(utf8(text)), hits)
    return joined.withColumns(
        {
            "n_words": F.col(word_count_col),
            "n_hit": F.coalesce(F.col(match_col).n_hit, F.lit(0)),
            "hits": F.coalesce(F.col(match_col).hits, F.array()),
            "item_ids": F.coalesce(F.col(match_col).item_ids, F.array()),
            "contaminated": F.col(match_col).isNotNull(),
        }
    ).drop(match_col, word_count_col)
