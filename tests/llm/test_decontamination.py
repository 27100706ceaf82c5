"""Test decontamination against a brute-force sliding-window reference implementation."""

import math
import re

import pytest

from starmill.llm.decontamination import find_contamination
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import collect_by_id, documents, to_intervals, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(0, 25)
STEM = "Which of the following is the best answer to this"
WORDS = QUESTION.split()
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, f"{STEM} {generate_text(1, 4)}?"),
    (10, f"{STEM} {generate_text(2, 4)}?"),
    (3, "Solo!"),
    (4, "two WORDS"),
    (5, "la la la la"),
    (None, "an item without id"),
    (6, None),
    (7, "?!"),
]
TEXTS = [
    None,
    "",
    QUESTION,
    ", ".join(WORDS[3:13]),
    " ".join(WORDS[3:12]),
    " ".join(WORDS[12:20]),
    " ".join([*WORDS[:9], "swapped", *WORDS[10:19]]),
    f"{STEM.upper()}\n{generate_text(3, 20)} solo two-words two",
    "la la la",
    "la la la la la, an item without id",
    f"{generate_text(4, 45_000)} {QUESTION}",
    *(f"which of the following is {generate_text(seed, 20)}" for seed in range(10, 30)),
]


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_hits(text, containment):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        for window in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, bool(item_words)))
        ):
            window_size, ngram_size = len(window), min(len(window), 3)
            offsets = range(window_size - ngram_size + 1)
            candidate_starts = {
                i - o for i, word in enumerate(words) if word in window for o in offsets
            }
            for start in (
                i for i in candidate_starts if 0 <= i <= len(words) - window_size
            ):
                doc_window = words[start : start + window_size]
                overlap = sum(
                    doc_window[o : o + ngram_size] == window[o : o + ngram_size]
                    for o in offsets
                )
                if overlap >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        to_intervals(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    ("containment", "screen_bits"), [(1, 2**28), (1, 64), (0.6, 2**28)]
)
def test_hits_match_brute_force(spark, containment, screen_bits):
    docs = documents(spark, TEXTS)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    result = collect_by_id(
        find_contamination(docs, benchmark, 10, containment, screen_bits=screen_bits)
    )
    expected = [reference_hits(text, containment) for text in TEXTS]
    assert [tuple(row.values())[2:] for row in result] == expected


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (None, "a solo", "k", "old"),
        *[(1, "solo", None, None)] * 2,
        (1, "duo", None, None),
    ]
    docs = make_df(spark, "doc_id long, text string, key string, n_hit string", rows)
    result = find_contamination(
        docs, make_df(spark, f"{BENCHMARK_SCHEMA}, words int", BENCHMARK_ITEMS)
    )
    assert collect_rows(result, "doc_id", "key", "n_words", "n_hit") == [
        (None, "k", 2, 1),
        (1, None, 1, 0),
        *[(1, None, 1, 1)] * 2,
    ]


def test_handles_empty_inputs(spark):
    result = find_contamination(
        documents(spark, ["some words"]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_rows(result) == [(0, "some words", 2, 0, [], [], False)]
    assert (
        collect_rows(
            find_contamination(
                documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
            )
        )
        == []
    )
