"""Tokenize blocks of UTF-8 texts into words without allocating an object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from starmill.llm.hashing import hash_slices

# Texts are processed in blocks of about this size so that their arrays fit in the CPU cache.
BLOCK_BYTES = 256 * 1024
_SPACE = ord(" ")

# A tokenization rule is a byte translation table that maps every word delimiter to a space.
WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
WHITESPACE_TO_SPACE_LOWER = WHITESPACE_TO_SPACE.lower()
ALPHANUMERIC_LOWER = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (first row index, texts) for each block of whole rows. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    starts = lengths_to_offsets(pc.binary_length(column).to_numpy())[:-1]
    bounds = run_offsets(starts // BLOCK_BYTES).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        yield start, column[start:stop].to_pylist()


def map_blocks(func: Callable[[list[bytes]], pa.Array], column: pa.Array) -> pa.Array:
    """Apply ``func`` to each block of a column. It must return one value per text."""
    results = [func(texts) for _, texts in blocks(column)]
    return pa.concat_arrays(results or [func([])])


class TokenizedBlock:
    """A tokenized block of texts, with words indexed consecutively across the block.

    ``starts`` and ``stops`` are each word's byte offsets in ``data``. Text ``t`` begins at byte
    ``origins[t]`` and contains ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: list[bytes], rule: bytes = WHITESPACE_TO_SPACE):
        self.data = b" ".join([b"", *texts, b""]).translate(rule)
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self._bytes = np.frombuffer(self.data, np.uint8)
        in_word = self._bytes != _SPACE
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = bounds[0::2] + 1
        self.stops = bounds[1::2] + 1
        self.firsts = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.stops)

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of n-grams of ``length`` words in each text."""
        return np.maximum(self.counts - length + 1, 0)

    def windows(self, length: int) -> np.ndarray:
        """Return the first word index of every n-gram of ``length`` words within a single text."""
        return concat_ranges(self.firsts[:-1], self.window_counts(length))

    def owners(self, indices: np.ndarray) -> np.ndarray:
        """Map word indices to the indices of the texts that contain them."""
        return np.searchsorted(self.firsts, indices, "right") - 1

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        lengths = self.stops[indices] - self.starts[indices]
        buffers = (
            lengths_to_offsets(lengths),
            self._bytes[concat_ranges(self.starts[indices], lengths)],
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(indices), [None, *map(pa.py_buffer, buffers)]
        )
        return words.cast(pa.binary())

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated, each with one trailing space, and their new offsets."""
        mask = self._bytes != _SPACE
        mask[self.stops] = True
        return self._bytes[mask].tobytes(), lengths_to_offsets(
            self.stops - self.starts + 1
        )


def word_count(text: Column | str, rule: bytes = WHITESPACE_TO_SPACE) -> Column:
    """Return the word count of each value in a text column, or 0 for null."""

    @F.arrow_udf("long")
    def count_words(column: pa.Array) -> pa.Array:
        return map_blocks(
            lambda texts: pa.array(TokenizedBlock(texts, rule).counts), column
        )

    return count_words(text)
