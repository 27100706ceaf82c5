"""Test substring deduplication against a brute-force count of every word window."""

import pytest

from starmill.llm.substrings import remove_repeated_windows
from tests.helpers import make_df, get_physical_plan, collect_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    to_intervals,
    generate_text,
    find_repeated_positions,
)

PASSAGE = generate_text(0, 40)
TEXTS = [
    None,
    "",
    " \n ",
    "echo " * 36,
    "once " * 35,
    *[generate_text(1, 60)] * 30,
    *(
        f"{generate_text(seed, 50)}\n{PASSAGE}\t{generate_text(-seed - 1000, 9)}"
        for seed in range(10, 40)
    ),
    PASSAGE.replace(" ", "  \r\n"),
    PASSAGE.upper(),
    " ".join(PASSAGE.split()[:34]),
    f"{generate_text(2, 35)} {generate_text(3, 35)}",
    f"{generate_text(3, 35)} between {generate_text(2, 35)}",
    f"{generate_text(4, 70_000)} {PASSAGE} {generate_text(5, 100)} {generate_text(4, 50)}",
    *(generate_text(seed, 80, vocabulary=4) for seed in range(50, 60)),
]


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(35, 2**24), (5, 20_000), (1, 2**24)]
)
def test_removal_matches_brute_force(spark, window, shard_bytes):
    words = [tuple((text or "").encode().split()) for text in TEXTS]
    result_df = remove_repeated_windows(
        documents(spark, TEXTS), window, shard_bytes=shard_bytes
    )
    for row, doc_words, repeated in zip(
        collect_by_id(result_df),
        words,
        find_repeated_positions(words, window),
        strict=True,
    ):
        assert (row["n_words"], row["n_removed"]) == (len(doc_words), len(repeated))
        assert row["removed"] == to_intervals(repeated)
        expected_words = [word for i, word in enumerate(doc_words) if i not in repeated]
        assert (row["text"] or "").encode().split() == expected_words


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    schema = (
        "doc_id long, text string, shard string, `a.b` map<string, int>, n_words string"
    )
    rows = [
        (None, "Intro\n\nx y z\nOutro", "s", {"k": 1}, "old"),
        (1, "x y z", None, None, None),
        (2, "p q r", "t", None, None),
        (2, "p q r", "t", None, None),
        (2, "own words stay", "u", None, None),
        (3, None, None, None, None),
    ]
    result_df = remove_repeated_windows(make_df(spark, schema, rows), 3)
    assert result_df.columns == [
        "doc_id",
        "text",
        "shard",
        "a.b",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert collect_rows(
        result_df, "doc_id", "text", "shard", "n_words", "n_removed"
    ) == [
        (None, "Intro\n\nOutro", "s", 5, 3),
        (1, "", None, 3, 3),
        (2, "", "t", 3, 3),
        (2, "", "t", 3, 3),
        (2, "own words stay", "u", 3, 0),
        (3, None, None, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_windows(documents(spark, []))) == []


def test_texts_are_shuffled_once(spark, tmp_path):
    documents(spark, TEXTS[:9]).write.parquet(str(tmp_path / "docs"))
    result_df = remove_repeated_windows(spark.read.parquet(str(tmp_path / "docs")))
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)
