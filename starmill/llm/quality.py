"""Score document quality by co-training (Blum and Mitchell, 1998) a content and a metadata view.

Both classifiers start from the same labelled sample. In each round they score all unlabelled
documents, and each is retrained with the other's high-confidence pseudo-labels. Their outputs are
calibrated on held-out labels, and the final score combines the two calibrated views.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm import logistic
from starmill.llm.arrays import to_struct_array
from starmill.llm.frames import materialize_with_metrics, uniform
from starmill.llm.quality_views import PENALTIES, decode, describe, feature_inputs
from starmill.operators.combine import join_summary

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}


@dataclass(frozen=True)
class CoTrainingOptions:
    """Limits on the training data. All other steps process every document.

    At most ``labelled_rows`` labelled documents are collected, and a quarter of them are held out
    for calibration. In each of the ``rounds``, each view labels about ``pseudo_labels`` documents
    for the other, sampled from those with a class probability of at least ``confidence``.
    """

    labelled_rows: int = 20_000
    rounds: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.98
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights per view, the weights that combine them, and pseudo-label counts."""

    views: dict[str, np.ndarray]
    combination: np.ndarray
    taught: dict[str, int] = field(default_factory=dict)

    def probabilities(self, features: pa.Table) -> np.ndarray:
        """Predict the probability that each document is high quality from its features."""
        return logistic.sigmoid(
            logistic.predict(
                self.combination, _predict_view_log_odds(self.views, features)
            )
        )


def _predict_view_log_odds(
    view_weights: dict[str, np.ndarray], features: pa.Table
) -> np.ndarray:
    log_odds = [
        logistic.predict(weights, decode(features[view], view))
        for view, weights in view_weights.items()
    ]
    return np.column_stack(log_odds)


def _calibrate(log_odds: np.ndarray, held_out: pa.Table) -> np.ndarray:
    """Fit Platt scaling to one or more log-odds columns, averaging them if nothing is held out."""
    labels = held_out["label"].to_numpy()
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    prior = np.append(np.full(log_odds.shape[1], 1 / log_odds.shape[1]), 0)
    return logistic.fit(log_odds, targets, 1.0, prior)


def _fit_view(view: str, examples: pa.Table, held_out: pa.Table) -> np.ndarray:
    """Fit one view's classifier and return its weights with calibration applied."""
    labels = examples["label"].to_numpy()
    weights = logistic.fit(decode(examples[view], view), labels, PENALTIES[view])
    slope, intercept = _calibrate(
        _predict_view_log_odds({view: weights}, held_out), held_out
    )
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _sample_rows(
    df: DataFrame, fraction: Column | float, max_rows: int, seed: int
) -> pa.Table:
    """Collect a random ``fraction`` of the rows, capped at ``max_rows``."""
    random_value = uniform("identity", F.lit(seed))
    return (
        df.filter(random_value < fraction)
        .orderBy(random_value / fraction, *df.columns)
        .limit(max_rows)
        .toArrow()
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    view_weights: dict[str, np.ndarray],
    quotas: dict[bool, float],
    confidence: float,
    seed: int,
) -> pa.Table:
    """Sample about ``quotas[label]`` high-confidence documents per ``teacher`` and ``label``."""

    @F.arrow_udf("content double, metadata double")
    def predict_probabilities(content: pa.Array, metadata: pa.Array) -> pa.Array:
        log_odds = _predict_view_log_odds(
            view_weights, pa.table({"content": content, "metadata": metadata})
        )
        return to_struct_array(**dict(zip(view_weights, logistic.sigmoid(log_odds).T)))

    confident = (
        unlabelled.select(
            "identity",
            *view_weights,
            predict_probabilities("content", "metadata").alias("belief"),
        )
        .selectExpr(
            "*",
            "stack(2, 'content', belief.content, 'metadata', belief.metadata) AS (teacher, p)",
        )
        .filter(F.greatest("p", 1 - F.col("p")) >= confidence)
        .selectExpr("identity", *view_weights, "p > 0.5 AS label", "teacher")
    )
    fraction = F.lit(0.0)
    for teacher, label, count in (
        confident.groupBy("teacher", "label").count().collect()
    ):
        in_stratum = (F.col("teacher") == teacher) & (F.col("label") == label)
        fraction = F.when(in_stratum, quotas[label] / count).otherwise(fraction)
    return _sample_rows(
        confident, fraction, round(len(view_weights) * sum(quotas.values())), seed
    )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    options: CoTrainingOptions = CoTrainingOptions(),
    *,
    metadata: Sequence[Column | str] = ("source", "lang"),
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "quality",
) -> QualityModel:
    """Train on ``docs``, some of which ``labels`` marks by id as good (1) or bad (0).

    Null labels, labels for unknown or null ids, conflicting labels for one id, and documents
    without words are ignored. Training needs examples of both classes; otherwise the model
    predicts 0.5 for every document.
    """
    resolved_labels = (
        labels.groupBy(F.col(doc_id).alias("id"))
        .agg(F.collect_set(F.col(label).cast("boolean")).alias("given"))
        .selectExpr("id", "if(size(given) = 1, given[0], NULL) AS label")
    )
    view_udf = F.arrow_udf(describe, "content binary, metadata binary, n_words long")
    features = docs.select(
        F.col(doc_id).alias("id"), view_udf(*feature_inputs(text, metadata)).alias("v")
    )
    features, metrics = materialize_with_metrics(
        join_summary(features.select("id", "v.*"), resolved_labels, "id", "left"),
        labelled=F.count(F.when(F.col("n_words") > 0, F.col("label"))),
    )
    nonempty_docs = features.filter("n_words > 0").select(
        F.xxhash64("id", "content").alias("identity"), *_OTHER_VIEW, "label"
    )
    fraction = options.labelled_rows / max(metrics["labelled"], 1)
    sample = _sample_rows(
        nonempty_docs.filter("label IS NOT NULL"),
        fraction,
        options.labelled_rows,
        options.seed,
    )
    if len(sample["label"].unique()) < 2:
        return QualityModel(
            {view: 0 * PENALTIES[view] for view in _OTHER_VIEW}, np.zeros(3)
        )

    sample, is_held_out = sample.sort_by("label"), np.arange(len(sample)) % 4 == 3
    held_out = sample.filter(is_held_out)
    seed_examples = sample.filter(~is_held_out)
    examples = dict.fromkeys(_OTHER_VIEW, seed_examples)
    view_weights = {
        view: _fit_view(view, examples[view], held_out) for view in _OTHER_VIEW
    }

    # Quotas preserve the class balance and, per round, never exceed the number of real labels.
    positive_rate = pc.mean(sample["label"]).as_py()
    labels_per_round = min(options.pseudo_labels, len(seed_examples))
    quotas = {
        True: positive_rate * labels_per_round,
        False: (1 - positive_rate) * labels_per_round,
    }
    for round_number in range(1, options.rounds + 1):
        unlabelled = nonempty_docs.filter("label IS NULL")
        pseudo_labelled = _select_pseudo_labels(
            unlabelled,
            view_weights,
            quotas,
            options.confidence,
            options.seed + round_number,
        )
        for view, other_view in _OTHER_VIEW.items():
            in_training_set = pc.field("identity").isin(
                examples[view]["identity"].unique()
            )
            new_examples = pseudo_labelled.filter(
                (pc.field("teacher") == other_view) & ~in_training_set
            ).drop_columns("teacher")
            examples[view] = pa.concat_tables(
                [examples[view], new_examples.cast(seed_examples.schema)]
            )
        view_weights = {
            view: _fit_view(view, examples[view], held_out) for view in _OTHER_VIEW
        }
    pseudo_label_counts = {
        view: len(rows) - len(seed_examples) for view, rows in examples.items()
    }
    return QualityModel(
        view_weights,
        _calibrate(_predict_view_log_odds(view_weights, held_out), held_out),
        pseudo_label_counts,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    *,
    metadata: Sequence[Column | str] = ("source", "lang"),
    text: str = "text",
) -> DataFrame:
    """Add ``quality_score`` (probability of high quality) and ``keep`` (score >= ``threshold``).

    ``metadata`` must match what the model was trained with; null is treated as a regular value.
    Full texts are scored within their partitions, without a shuffle. A text that is null or has no
    words scores 0. Both columns overwrite any of the same names; others pass through, and
    duplicate rows get equal scores. Empty input gives empty output.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array, tags: pa.Array) -> pa.Array:
        features = pa.Table.from_struct_array(describe(texts, tags))
        return pa.array(
            model.probabilities(features) * (features["n_words"].to_numpy() > 0)
        )

    scored = docs.withColumn("quality_score", score(*feature_inputs(text, metadata)))
    return scored.withColumn("keep", F.col("quality_score") >= threshold)
