"""Exact top-k search by inner product, with MaxScore (Turtle and Flood, 1995) in every shard."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.arrays import run_offsets
from starmill.llm.frames import group_by_shard, shard_id, materialize_with_metrics

SHARD_POSTINGS = 2_000_000
BLOCK_QUERIES = 8192
# Partial scores cannot overflow a long if both vectors have a squared norm below this.
_MAX_SQUARED_NORM = 9.2e18


class _Postings:
    """The posting list of one term in a shard: sorted row indices and their weights."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_size: int):
        self.least = int(weights.min())
        self.greatest = int(weights.max())
        self.rows, self.weights = rows, weights
        if 2 * len(rows) > shard_size:
            # A dense array is smaller and faster when the term occurs in most rows.
            self.rows = None
            self.weights = np.zeros(shard_size, np.int64)
            self.weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on this term's contribution to any row's score."""
        return max(query_weight * self.least, query_weight * self.greatest, 0)

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        """Add this term's contribution to the scores of all rows that contain it."""
        scores[slice(None) if self.rows is None else self.rows] += (
            query_weight * self.weights
        )

    def probe(self, query_weight: int, rows: np.ndarray) -> np.ndarray:
        """Return this term's contribution to the scores of the given rows."""
        if self.rows is None:
            return query_weight * self.weights[rows]
        positions = np.minimum(self.rows.searchsorted(rows), len(self.rows) - 1)
        return query_weight * self.weights[positions] * (self.rows[positions] == rows)


def _build_inverted_index(shard: pa.Table) -> dict[int, _Postings]:
    terms = pc.list_flatten(shard["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    rows = np.repeat(
        np.arange(len(shard)), pc.list_value_length(shard["terms"]).to_numpy()
    )[order]
    terms, weights = terms[order], pc.list_flatten(shard["weights"]).to_numpy()[order]
    offsets = run_offsets(terms).tolist()
    return {
        int(terms[start]): _Postings(rows[start:stop], weights[start:stop], len(shard))
        for start, stop in zip(offsets, offsets[1:])
    }


def _max_score_top_k(
    terms: list[tuple[_Postings, int]], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's top ``k`` eligible rows and their scores, breaking ties by row order."""
    terms = sorted(terms, key=lambda term: -term[0].bound(term[1]))
    bounds = [postings.bound(query_weight) for postings, query_weight in terms]
    remaining_bounds = list(accumulate(reversed(bounds), initial=0))[::-1]
    scores = np.zeros(len(eligible), np.int64)
    rows = np.flatnonzero(eligible)

    # Fully score the top rows on the highest-impact terms to get a lower bound on the k-th score.
    n_traversed = math.ceil(len(terms) / 4)
    for postings, query_weight in terms[:n_traversed]:
        postings.traverse(query_weight, scores)
    threshold = -(2**63)
    if len(rows) > 4 * k:
        top_rows = rows[np.argpartition(scores[rows], -4 * k)[-4 * k :]]
        remaining_scores = sum(
            postings.probe(query_weight, top_rows)
            for postings, query_weight in terms[n_traversed:]
        )
        threshold = int(np.sort(scores[top_rows] + remaining_scores)[-k])

    # A term is essential if an unseen row could reach the threshold on it and the remaining terms.
    while n_traversed < len(terms) and remaining_bounds[n_traversed] >= threshold:
        postings, query_weight = terms[n_traversed]
        postings.traverse(query_weight, scores)
        n_traversed += 1

    scores = scores[rows]
    for (postings, query_weight), bound in zip(
        terms[n_traversed:], remaining_bounds[n_traversed:]
    ):
        competitive = (scores >= threshold - bound).nonzero()[0]
        rows = rows[competitive]
        scores = scores[competitive] + postings.probe(query_weight, rows)
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return rows[top_indices], scores[top_indices]


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    index = _build_inverted_index(shard)
    matches = [np.empty((0, 3), np.int64)]
    for query in queries.to_pylist():
        term_weights = zip(query["terms"], query["weights"])
        terms = [
            (index[term], query_weight)
            for term, query_weight in term_weights
            if query_weight and term in index
        ]
        eligible = ids != query["id"] if skip_own else np.ones(len(ids), bool)
        rows, scores = _max_score_top_k(terms, eligible, k)
        matches.append(
            np.column_stack([np.full(len(rows), query["id"]), ids[rows], scores])
        )
    return pa.table(list(np.concatenate(matches).T), ["query_id", "id", "score"])


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize a dense vector into a map from each position to ``floor(scale * x)``.

    A component that is null or not finite becomes a null weight.
    """

    def to_map_entry(value: Column, position: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.struct(position, F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)))

    return F.map_from_entries(F.transform(embedding, to_map_entry))


def _select_valid_vectors(rows: DataFrame, row_id: str, vector: str) -> DataFrame:
    """Select ``id``, ``terms`` and ``weights`` from the rows with a valid id and vector."""
    terms = F.map_keys(vector)
    if rows.schema[vector].dataType.keyType.typeName() == "string":
        terms = F.transform(terms, lambda term: F.xxhash64(term))
    squared_norm = F.aggregate("weights", F.lit(0.0), lambda acc, w: acc + F.pow(w, 2))
    return (
        rows.select(
            F.col(row_id).cast("long").alias("id"),
            terms.cast("array<long>").alias("terms"),
            F.map_values(vector).cast("array<long>").alias("weights"),
        )
        .filter("id IS NOT NULL")
        .filter(squared_norm < _MAX_SQUARED_NORM)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    row_id: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
    shard_postings: int = SHARD_POSTINGS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, candidate id and ``score`` for each query's top ``k`` matches.

    Both inputs have an integer id and a ``vector`` that maps integer or string terms to signed
    integer weights: term impacts of a text, or an embedding passed through :func:`quantize`.
    The score is the inner product, in which a missing term counts as 0, and ties go to the smaller
    id. ``skip_own`` excludes candidates with the same id as the query. Queries with fewer than
    ``k`` candidates return them all. The result is empty if either input is empty.

    Rows with a null id, vector or weight are excluded, as are vectors so large that a score could
    overflow a long. Duplicate candidates are ranked separately; queries are deduplicated by id,
    keeping the greatest vector. Other columns are ignored.

    Candidates are partitioned into shards of about ``shard_postings`` weights and queries into
    blocks of about ``block_queries``. A task holds one of each, so nothing is broadcast or
    collected.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    unique_queries = (
        _select_valid_vectors(queries, row_id, vector)
        .groupBy("id")
        .agg(F.max(F.struct("terms", "weights")))
    )
    query_vectors, query_metrics = materialize_with_metrics(
        unique_queries.toDF("id", "vector").select("id", "vector.*")
    )
    candidate_vectors, candidate_metrics = materialize_with_metrics(
        _select_valid_vectors(candidates, row_id, vector),
        postings=F.sum(F.size("terms") + 1),
    )
    n_shards = math.ceil((candidate_metrics["postings"] or 1) / shard_postings)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(query_metrics["rows"] / block_queries),
        math.ceil(parallelism / n_shards),
    )

    # Tile ``shard * n_blocks + block`` pairs one query block with one candidate shard.
    first_tile = shard_id(n_shards, "id") * n_blocks
    block_id = shard_id(n_blocks, "id")
    shard_tiles = F.sequence(first_tile, first_tile + n_blocks - 1)
    block_tiles = F.sequence(block_id, F.lit(n_shards * n_blocks - 1), F.lit(n_blocks))
    matches = (
        group_by_shard(
            candidate_vectors.withColumn("tile", F.explode(shard_tiles)), "tile"
        )
        .cogroup(
            group_by_shard(
                query_vectors.withColumn("tile", F.explode(block_tiles)), "tile"
            )
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, skip_own),
            "query_id long, id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = matches.select(
        "query_id", rank.alias("rank"), F.col("id").alias(row_id), "score"
    )
    return ranked.filter(F.col("rank") <= k)
