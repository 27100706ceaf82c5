"""Test suffix-array deduplication against a brute-force count of every substring."""

import random

import pytest

from starmill.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    to_intervals,
    generate_text,
    find_repeated_positions,
)

PASSAGE = generate_text(0, 60)
PHRASE = generate_text(1, 21)
LETTERS = "".join(random.Random(2).choices("abcdefgh", k=1000))
TEXTS = [
    None,
    "",
    "x" * 200,
    "y" * 201,
    "é" * 150,
    "ab" * 20_000,
    *(f"{count}{'la mi. ' * count}{count}" for count in range(27, 60)),
    *[generate_text(3, 90)] * 20,
    *(
        f"{generate_text(seed, 30)} {PASSAGE} {generate_text(seed + 500, 30)}"
        for seed in range(10, 40)
    ),
    *(
        f"{generate_text(seed, 30, 9)} {PHRASE} {generate_text(seed + 500, 30, 9)}"
        for seed in range(100, 160)
    ),
    *[f"{generate_text(101, 30, 9)} {PHRASE} {generate_text(7, 30)}"] * 2,
    f"<{LETTERS[:200]}>",
    f"[{LETTERS[:200]}]",
    f"<{LETTERS[300:499]}>",
    f"[{LETTERS[300:499]}]",
    LETTERS[500:700],
    LETTERS[700:900],
    LETTERS[600:800],
    f"{generate_text(4, 12_000)} {PASSAGE} {generate_text(4, 3_000)}",
]


@pytest.mark.parametrize(
    ("length", "tuning"),
    [
        (200, {}),
        (200, {"shard_bytes": 5_000, "home_bytes": 600}),
        (12, {"home_bytes": 200}),
        (1, {}),
    ],
)
def test_removal_matches_brute_force(spark, length, tuning):
    texts = [(text or "").encode() for text in TEXTS]
    result = collect_by_id(
        remove_repeated_bytes(documents(spark, TEXTS), length, **tuning)
    )
    for row, doc_bytes, repeated in zip(
        result, texts, find_repeated_positions(texts, length), strict=True
    ):
        assert row["removed"] == to_intervals(repeated)
        assert row["kept"] == bytes(
            byte for i, byte in enumerate(doc_bytes) if i not in repeated
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    schema = "doc_id long, text string, key string, spans string, kept int"
    rows = [
        (None, "1 shared 2", "k", "s", 0),
        (1, "3 shared 4", None, None, None),
        (2, "repeated", None, None, None),
        (2, "repeated", None, None, None),
        (3, None, None, None, None),
    ]
    result_df = remove_repeated_bytes(make_df(spark, schema, rows), 6)
    assert collect_rows(result_df, "doc_id", "key", "spans", "kept") == [
        (None, "k", "s", b"12"),
        (1, None, None, b"34"),
        (2, None, None, b""),
        (2, None, None, b""),
        (3, None, None, b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_bytes(documents(spark, []))) == []
