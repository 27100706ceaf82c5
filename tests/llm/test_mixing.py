"""Test data mixing against hand-computed token budgets."""

import random
from collections import Counter

import pytest

from starmill.llm.mixing import Level, mix_to_weights
from tests.helpers import make_df, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id long, domain string, lang string, source string, n_tokens long"
)
LEVELS = [
    Level("domain", {"web": 1, "books": 1, "spam": 0}),
    Level("lang", {"en": 3, ("books", "en"): 1}),
    Level("source"),
]
AVAILABLE_TOKENS = {
    ("web", "en", "big"): 5000,
    ("web", "en", "tiny"): 50,
    ("web", "de", "big"): 5000,
    ("books", "en", "shelf"): 100,
    ("books", "de", "shelf"): 600,
    ("spam", "en", "big"): 5000,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for leaf, remaining_tokens in AVAILABLE_TOKENS.items():
        while remaining_tokens:
            rows.append((len(rows), *leaf, min(rng.randint(1, 20), remaining_tokens)))
            remaining_tokens -= rows[-1][-1]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        # Siblings cover both shortfalls, so each domain still gets 500 tokens and web/en gets 375.
        (1000, 1, [325, 50, 125, 100, 400, 0]),
        # The books domain can supply only 1,400 of its 2,000 tokens, so web gets 2,600.
        (4000, 2, [1850, 100, 650, 200, 1200, 0]),
        (10**15, 1.5, [7500, 75, 7500, 150, 900, 0]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    docs, total, epochs, expected
):
    sampled_tokens = Counter()
    truncated_docs = Counter()
    rows = collect_rows(mix_to_weights(docs, LEVELS, total, epochs))
    for _, *leaf, doc_length, epoch, tokens in rows:
        sampled_tokens[*leaf, epoch] += tokens
        truncated_docs[*leaf] += tokens < doc_length
    for (leaf, available), budget in zip(AVAILABLE_TOKENS.items(), expected):
        assert [sampled_tokens[*leaf, 0], sampled_tokens[*leaf, 1]] == [
            min(budget, available),
            max(budget - available, 0),
        ]
    assert sampled_tokens.total() == sum(expected) and max(truncated_docs.values()) <= 1
    assert len({(row[0], row[-2]) for row in rows}) == len(rows)


def test_sample_is_prefix_of_seeded_order(docs):
    def sample_ids(df, total, **options):
        return set(collect_rows(mix_to_weights(df, LEVELS, total, **options), "doc_id"))

    baseline_ids = sample_ids(docs, 1001)
    assert baseline_ids == sample_ids(docs.repartition(5), 1001, slice_rows=7)
    assert baseline_ids < sample_ids(docs, 2000)
    assert baseline_ids != sample_ids(docs, 1001, seed=1)


def test_handles_edge_cases_and_column_name_collisions(spark):
    schema = "doc_id long, source string, n_tokens long, path string, epoch string"
    rows = [
        (None, None, 10**12, "p"),
        (1, "a", 10),
        (1, "a", 10),
        (2, "a", None),
        (3, "b", 0),
    ]
    mixed = mix_to_weights(
        make_df(spark, schema, [*rows, (4, "a", -5)]), [Level("source")], 24
    )
    assert collect_rows(mixed) == [
        (None, None, 10**12, "p", 0, 12),
        *[(1, "a", 10, None, 0, 6)] * 2,
    ]


def test_handles_empty_input(spark):
    assert (
        collect_rows(mix_to_weights(make_df(spark, DOCUMENTS_SCHEMA, []), LEVELS)) == []
    )
