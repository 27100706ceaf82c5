"""Test that each corpus pipeline stage removes exactly the data it targets."""

import corpus_pipeline
import pytest

from starmill.llm.frames import materialize
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " keep string, n_lines string, contaminated string"
)
FOOTER = generate_text(1000, 6)
LEAK = generate_text(1001, 12)
CLEAN_DOCS = [
    (n, generate_text(n, 90), "en", f"src{n % 3}", 0, "own") for n in range(40)
]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 90).replace(" ", "### "), "en", "src0", 0, "own")
    for n in range(40, 60)
]
INJECTED_DOCS = [
    *(
        (n, f"{generate_text(n, 90)}\n{FOOTER}", "de", "src1", 0, "own")
        for n in range(60, 64)
    ),
    (70, generate_text(5, 90), "en", "src7", 0, "own"),
    (71, generate_text(71, 50_000), None, None, None, "own"),
    (72, generate_text(71, 50_000) + " more", "en", "src8", 0, "own"),
    (73, f"{generate_text(73, 90)} {LEAK}", "en", "src0", 0, "own"),
    (74, None),
    (75, ""),
    (None, generate_text(76, 90), "fr", "src4", 0, "own"),
    CLEAN_DOCS[0],
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = make_df(
        spark, "doc_id long, quality int", [(n, int(n < 40)) for n in range(10, 55)]
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = make_df(spark, "item_id long, text string", [(1, LEAK)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_documents(spark, folder):
    results = [
        make_df(spark, DOCUMENTS_SCHEMA, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS)
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    _, filtered, line_deduped, doc_deduped, decontaminated, mixed = (
        [row[0] for row in collect_rows(df)] for df in results
    )

    assert (
        filtered
        == line_deduped
        == [None, 0, *range(40), *range(60, 64), 70, 71, 72, 73]
    )
    assert doc_deduped == [None, *range(40), *range(60, 64), 71, 73]
    assert decontaminated == doc_deduped[:-1]
    assert set(mixed) <= set(decontaminated) and len(mixed) > len(set(mixed))
    assert (generate_text(60, 90), len(generate_text(60, 90))) in collect_rows(
        results[2], "text", "n_chars"
    )
    for result in results[1:-1]:
        assert result.dtypes == results[0].dtypes
        assert set(collect_rows(result, "keep", "n_lines", "contaminated")) == {
            ("own", None, None)
        }


def test_handles_empty_corpus(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, folder)) == []
