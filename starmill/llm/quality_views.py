"""Feature extraction for the content and metadata views used by the quality classifiers.

A view is a fixed-length vector of features between 0 and 1, quantized to one byte each.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.llm.arrays import run_offsets, to_struct_array
from starmill.llm.frames import utf8
from starmill.llm.hashing import window_hashes
from starmill.llm.words import WHITESPACE_TO_SPACE_LOWER, TokenizedBlock, blocks

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "|",
    "#$%&*+=@^_~`\\",
    "<>[]{}",
    "\"'()-/",
)
_GROUP_OF_BYTE = np.array(
    [[chr(b) in group for group in _CHARACTER_GROUPS] for b in range(256)]
)
_STYLE_FEATURES = 2 * (len(_CHARACTER_GROUPS) + 4)
_VOCABULARY_BUCKETS = 128
_TAG_BUCKETS = 128
_SIZE_BINS = 24
_SIZE_FEATURES = 4

# Regularization strength per weight, intercept last. Hashed features are noisier, so they get more.
PENALTIES = {
    "content": np.array(
        [0.003] * _STYLE_FEATURES + [1.0] * _VOCABULARY_BUCKETS + [0.003]
    ),
    "metadata": np.array(
        [0.3] * (_SIZE_FEATURES * _SIZE_BINS) + [3.0] * _TAG_BUCKETS + [0.003]
    ),
}


def _extract_content_features(
    words: TokenizedBlock, histograms: np.ndarray
) -> np.ndarray:
    """Compute character-class, repetition, word-length and hashed bag-of-words features."""
    n_docs, hashes = len(histograms), words.hashes()
    doc_indices = np.repeat(np.arange(n_docs), words.counts)
    lengths = words.stops - words.starts
    bigrams = words.windows(2)
    trigrams = words.windows(3)
    trigram_keys = np.sort(
        doc_indices[trigrams] << 40 | window_hashes(hashes, 3)[trigrams] & (2**40 - 1)
    )
    pattern_matches = [
        doc_indices[bigrams[hashes[bigrams] == hashes[bigrams + 1]]],
        np.delete(trigram_keys, run_offsets(trigram_keys)[:-1]) >> 40,
        doc_indices[lengths <= 3],
        doc_indices[lengths >= 20],
    ]
    counts = np.column_stack(
        [np.bincount(rows, minlength=n_docs) for rows in pattern_matches]
    )

    # Smoothing constants in the denominators prevent extreme ratios for short texts.
    char_ratios = (
        histograms @ _GROUP_OF_BYTE / (histograms.sum(axis=1, keepdims=True) + 100)
    )
    style = np.hstack([char_ratios, counts / (words.counts[:, None] + 20)])
    bucket_indices = doc_indices * _VOCABULARY_BUCKETS + (
        hashes & _VOCABULARY_BUCKETS - 1
    )
    bag_of_words = np.bincount(
        bucket_indices, minlength=n_docs * _VOCABULARY_BUCKETS
    ).reshape(n_docs, -1)
    return np.hstack(
        [
            style,
            np.minimum(8 * style, 1),
            np.sqrt(bag_of_words / (words.counts[:, None] + 20)),
        ]
    )


def _extract_metadata_features(
    words: TokenizedBlock, histograms: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """One-hot encode hashed tags and binned size features based on byte, word and line counts."""
    n_bytes = histograms.sum(axis=1) + 1
    n_words = words.counts + 1
    n_lines = histograms[:, ord("\n")] + 1
    log_sizes = np.log2([n_bytes, n_lines, n_words / n_lines, n_bytes / n_words]).T * [
        1,
        2,
        2,
        6,
    ]
    bins = log_sizes.clip(0, _SIZE_BINS - 1).astype(int) + _SIZE_BINS * np.arange(
        _SIZE_FEATURES
    )
    features = np.zeros((len(tags), _SIZE_FEATURES * _SIZE_BINS + _TAG_BUCKETS))
    np.put_along_axis(
        features,
        np.hstack([bins, _SIZE_FEATURES * _SIZE_BINS + tags % _TAG_BUCKETS]),
        1,
        1,
    )
    return features


def _encode(features: np.ndarray) -> pa.Array:
    quantized = np.rint(255 * features).astype(np.uint8, order="C")
    row_type = pa.binary(quantized.shape[1])
    buffers = [None, pa.py_buffer(quantized)]
    return pa.Array.from_buffers(row_type, len(quantized), buffers).cast(pa.binary())


def decode(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Decode a quantized view into a feature matrix with one row per document."""
    quantized = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    return quantized.reshape(-1, len(PENALTIES[view]) - 1) / 255


def describe(texts: pa.Array, tags: pa.Array) -> pa.Array:
    """Compute ``content``, ``metadata`` and ``n_words`` for a batch of :func:`feature_inputs`."""
    tags = tags.flatten().to_numpy().reshape(len(texts), -1)
    feature_blocks = []
    for offset, block in blocks(texts):
        words = TokenizedBlock(block, WHITESPACE_TO_SPACE_LOWER)
        byte_arrays = (np.frombuffer(text, np.uint8) for text in block)
        histograms = np.array(
            [np.bincount(values, minlength=256) for values in byte_arrays]
        )
        content = _extract_content_features(words, histograms)
        metadata = _extract_metadata_features(
            words, histograms, tags[offset : offset + len(block)]
        )
        feature_blocks.append(
            to_struct_array(
                content=_encode(content),
                metadata=_encode(metadata),
                n_words=words.counts,
            )
        )
    return pa.concat_arrays(feature_blocks)


def feature_inputs(
    text: str, metadata: Sequence[Column | str]
) -> tuple[Column, Column]:
    """Return the text column and an array of metadata hashes, treating null as a regular value."""
    tags = (F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata))
    return utf8(text), F.array(*tags).cast("array<long>")
