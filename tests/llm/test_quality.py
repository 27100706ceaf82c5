"""Test the co-trained quality classifier on held-out labels."""

import numpy as np
import pytest

from starmill.llm.quality import CoTrainingOptions, co_train, score_quality
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, source string, lang string, label string, keep string"
)
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize(
    ("known", "accuracy"), [("doc_id % 2 = 0", 0.99), ("doc_id < 400", 0.97)]
)
def test_held_out_accuracy_and_calibration(spark, data_root, known, accuracy):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = co_train(docs, labels.filter(known))
    assert min(model.taught.values()) > 0
    scored = score_quality(docs, model).join(labels.filter(f"NOT ({known})"), "doc_id")
    y_true, y_pred, y_score = np.array(
        collect_rows(scored, "quality", "keep", "quality_score")
    ).T
    assert np.mean(y_true == y_pred) >= accuracy
    assert np.mean((y_true - y_score) ** 2) < 1 - accuracy


def test_handles_edge_cases_and_column_name_collisions(spark):
    high_quality = [(n, generate_text(n, 80), "a", "en") for n in range(40)]
    low_quality = [
        (n, generate_text(n, 80).replace(" ", "$$$ "), "b", "en") for n in range(40, 80)
    ]
    edge_cases = [
        (None, generate_text(99, 80), None, None),
        (90, None),
        (91, " "),
        *[(92, generate_text(98, 60_000))] * 2,
    ]
    labels = [(n, int(n < 40)) for n in range(20, 60)]
    labels += [(20, 1), (21, 0), (22, None), (None, 0), (90, 1), (12345, 0)]
    docs = make_df(spark, DOCUMENTS_SCHEMA, high_quality + low_quality + edge_cases)
    model = co_train(
        docs, make_df(spark, LABELS_SCHEMA, labels), CoTrainingOptions(rounds=1)
    )
    assert collect_rows(score_quality(docs, model).filter("keep"), "doc_id") == [
        (doc_id,) for doc_id in [None, *range(40), 92, 92]
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_non_empty_documents_when_labels_lack_a_class(spark, labels):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "some text"), (2, "")])
    scored = score_quality(docs, co_train(docs, make_df(spark, LABELS_SCHEMA, labels)))
    assert collect_rows(scored, "doc_id", "quality_score", "keep") == [
        (1, 0.5, True),
        (2, 0.0, False),
    ]


def test_handles_empty_input(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert (
        collect_rows(
            score_quality(docs, co_train(docs, make_df(spark, LABELS_SCHEMA, [(1, 1)])))
        )
        == []
    )
