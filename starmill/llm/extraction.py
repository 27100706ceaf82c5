"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier predicts each block's log-odds of being content, which set the capacity of its source
or sink edge. Smoothness edges penalize assigning different labels to blocks that are adjacent or
close in the element tree. The minimum cut then separates content from boilerplate, so a short line
inside an article is kept and a long one inside a menu is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import logistic
from starmill.llm.frames import uniform, utf8
from starmill.llm.html_blocks import Page
from starmill.llm.html_regions import (
    ARTICLE,
    BOILERPLATE,
    HEADINGS,
    OUTSIDE,
    UNMARKED,
    Regions,
)
from starmill.llm.min_cut import find_source_side

SAMPLE_PAGES = 500
_BLOCKS_PER_SAMPLED_PAGE = 100

# Block classifier features and their prior weights, which also initialize training.
PRIOR_WEIGHTS = {
    "log_words": 0.7,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.7,
    "is_heading": 1.0,
    "is_title": 2.5,
    "has_separators": -2.0,
    "in_densest": 5.0,
    "intercept": -5.0,
}
_PRIOR_STRENGTH = 0.02

# The classifier's log-odds are clipped to this magnitude before the region's log-odds are added.
_MAX_LOG_ODDS = 4.0
_REGION_LOG_ODDS = {BOILERPLATE: -20.0, OUTSIDE: -6.0, UNMARKED: 0.0, ARTICLE: 7.0}
_ADJACENCY, _SIBLINGS = 2.4, 1.3
# Capacities are scaled and rounded to integers so the max-flow computation is exact.
_CAPACITY_SCALE = 100


def _extract_block_features(page: Page, regions: Regions) -> np.ndarray:
    rows = [
        (
            math.log(block.text.count(" ") + 1),
            block.link_share,
            block.text[-1] in ".!?…。",
            block.element.tag in ("p", "blockquote", "pre"),
            block.element.tag in HEADINGS,
            block.element.tag == "h1",
            "|" in block.text or "©" in block.text or "·" in block.text,
            regions.densest.first <= index < regions.densest.stop,
        )
        for index, block in enumerate(page.blocks)
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS) - 1)


def _smoothness_edges(page: Page, regions: Regions) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges from each block to the previous block and to its previous sibling.

    Adjacency weights decay with tree distance. Blocks marked as boilerplate are deliberately
    disconnected from the rest, so they don't affect the labels of surrounding blocks.
    """
    is_boilerplate = [region == BOILERPLATE for region in regions.region]
    last_sibling = {}
    for index, block in enumerate(page.blocks):
        if index and is_boilerplate[index] == is_boilerplate[index - 1]:
            yield index - 1, index, round(
                _CAPACITY_SCALE * _ADJACENCY / max(block.distance, 2)
            )
        sibling_key = block.element.parent, is_boilerplate[index]
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, round(_CAPACITY_SCALE * _SIBLINGS)
        last_sibling[sibling_key] = index


def extract_page_text(markup: str, weights: np.ndarray) -> str:
    """Return the text of a page's content blocks, joined by spaces."""
    page = Page(markup)
    regions = Regions(page)
    logits = (
        logistic.predict(weights, _extract_block_features(page, regions))
        .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        .tolist()
    )
    gains = []
    for block, region, logit in zip(page.blocks, regions.region, logits):
        # Scale the article bonus by the fraction of the block that isn't link text.
        region_weight = 1 - block.link_share if region == ARTICLE else 1
        gains.append(
            round(_CAPACITY_SCALE * (logit + region_weight * _REGION_LOG_ODDS[region]))
        )
    content_indices = find_source_side(gains, _smoothness_edges(page, regions))
    return " ".join(page.blocks[index].text for index in content_indices)


def _extract_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for markup in batch["html"].to_pylist():
            page = Page(markup.decode(errors="replace"))
            regions = Regions(page)
            if ARTICLE in regions.region:
                step = math.ceil(len(page.blocks) / _BLOCKS_PER_SAMPLED_PAGE)
                labels = [region == ARTICLE for region in regions.region[::step]]
                features = _extract_block_features(page, regions)[::step].tolist()
                yield pa.record_batch({"features": features, "label": labels})


def fit_block_classifier(
    pages: DataFrame, *, html: str = "html", sample_pages: int = SAMPLE_PAGES
) -> np.ndarray:
    """Fit the block classifier, using explicit article markup as labels, and return its weights.

    Samples about ``sample_pages`` pages by content hash and trains on at most
    ``100 * sample_pages`` blocks. Returns :data:`PRIOR_WEIGHTS` if none has article markup.
    """
    sampled_pages = pages.filter(
        uniform(utf8(html)) < sample_pages / max(pages.count(), 1)
    )
    examples = (
        sampled_pages.select(utf8(html).alias("html"))
        .distinct()
        .mapInArrow(_extract_training_examples, "features array<double>, label boolean")
        .orderBy(uniform("features"), "label")
        .limit(sample_pages * _BLOCKS_PER_SAMPLED_PAGE)
        .toArrow()
    )
    features = np.array(examples["features"].to_pylist()).reshape(
        -1, len(PRIOR_WEIGHTS) - 1
    )
    penalty = 1 + _PRIOR_STRENGTH * len(features)
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    return logistic.fit(features, examples["label"].to_numpy(), penalty, prior)


def extract_main_text(
    pages: DataFrame,
    weights: np.ndarray | None = None,
    *,
    html: str = "html",
    text: str = "text",
) -> DataFrame:
    """Add each page's article as ``text``, without menus, adverts, comments, scripts or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined by single spaces in document order. If ``weights`` is omitted, it is fitted on
    ``pages`` with :func:`fit_block_classifier`.

    Pages that are null, empty or have no content yield an empty string, and malformed HTML is
    parsed on a best-effort basis. Ties in the minimum cut resolve to boilerplate. An existing
    ``text`` column is overwritten; other columns and duplicate rows are preserved. Empty input
    produces empty output. Each page is parsed whole within its partition, without a shuffle.
    """
    if weights is None:
        weights = fit_block_classifier(pages, html=html)

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        html_docs = (markup.as_py().decode(errors="replace") for markup in column)
        return pa.array(
            [extract_page_text(markup, weights) for markup in html_docs], pa.string()
        )

    return pages.withColumn(text, extract(utf8(html)))
