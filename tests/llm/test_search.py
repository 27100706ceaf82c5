"""Test MaxScore top-k search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest

from starmill.llm.search import _max_score_top_k, _Postings, quantize, top_k
from tests.helpers import make_df, collect_rows

VECTORS_SCHEMA = "vec_id long, vector map<string, long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, i + 1, vec_id, -score)
            for i, (score, vec_id) in enumerate(scores[:k])
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("terms", "per_row", "weights", "tuning"),
    [
        (24, (24, 24), (-99, 99), {}),
        (60, (0, 9), (1, 40), {"shard_postings": 700, "block_queries": 20}),
        (6, (0, 4), (-1, 1), {"shard_postings": 500}),
    ],
    ids=["dense", "sparse", "ties"],
)
def test_top_k_matches_brute_force(spark, terms, per_row, weights, tuning):
    rng = random.Random(terms)
    term_samples = (rng.sample(range(terms), rng.randint(*per_row)) for _ in range(600))
    rows = list(
        enumerate(
            {f"t{t}": rng.randint(*weights) for t in term_ids}
            for term_ids in term_samples
        )
    )
    result = top_k(
        make_df(spark, VECTORS_SCHEMA, rows[::10]),
        make_df(spark, VECTORS_SCHEMA, rows),
        5,
        **tuning,
    )
    assert collect_rows(result) == brute_force_top_k(rows[::10], rows, 5)


def test_non_essential_term_is_probed_but_not_traversed():
    num_docs = 1000
    rare_postings = _Postings(np.arange(30), np.arange(100, 130), num_docs)
    common_postings = _Postings(
        np.arange(num_docs), np.ones(num_docs, np.int64), num_docs
    )
    common_postings.traverse = None
    rows, scores = _max_score_top_k(
        [(common_postings, 1), (rare_postings, 1)], np.ones(num_docs, bool), 2
    )
    assert (rows.tolist(), scores.tolist()) == ([29, 28], [130, 129])


def test_handles_edge_case_embeddings_and_column_name_collisions(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [0.5, 0.0]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0] * 9000),
    ]
    rows += [
        (4, [-1.0, 1.0]),
        (None, [9.0]),
        (5, None),
        (6, [None, 9.0]),
        (7, [9.0, math.nan]),
    ]
    rows += [(8, [math.inf]), (9, [3e38]), (10, [1e9])]
    embeddings = make_df(
        spark, "vec_id long, embedding array<float>, id int, tile int", rows
    )
    vectors = embeddings.withColumn("vector", quantize("embedding"))
    assert collect_rows(top_k(vectors.filter("vec_id IN (0, 5, 7)"), vectors, 9)) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 1, 256 * 128),
        (0, 3, 2, 0),
        (0, 4, 3, 0),
        (0, 5, 4, -256 * 256 - 256),
    ]


def test_handles_empty_inputs(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, {"a": 1})])
    assert (
        collect_rows(top_k(empty_df, single_row_df))
        == collect_rows(top_k(single_row_df, empty_df))
        == collect_rows(top_k(single_row_df, single_row_df))
        == []
    )
    assert collect_rows(top_k(single_row_df, single_row_df, skip_own=False)) == [
        (1, 1, 1, 1)
    ]
