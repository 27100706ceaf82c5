"""Whole-array building blocks for the work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    borders = np.ones(len(keys[0]) + 1, bool)
    borders[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        borders[1:-1] |= key[1:] != key[:-1]
    return borders.nonzero()[0]


def merge_windows(
    starts: np.ndarray, length: int, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted windows that overlap or touch into maximal intervals, never across owners.

    Returns the start, the stop and the owner of each interval.
    """
    gaps = np.cumsum(np.diff(starts, prepend=0) > length)
    runs = run_offsets(gaps, owners)
    return starts[runs[:-1]], starts[runs[1:] - 1] + length, owners[runs[:-1]]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An array column that cuts ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """A struct column with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class HashSet:
    """A set of well-mixed 64-bit hashes that looks up whole arrays at once."""

    def __init__(self, hashes: np.ndarray):
        self._members = np.sort(hashes)
        self._slots = np.zeros(16 << len(hashes).bit_length(), bool)
        self._slots[hashes & (len(self._slots) - 1)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The indices of those ``hashes`` that are in the set."""
        likely = np.flatnonzero(self._slots[hashes & (len(self._slots) - 1)])
        places = np.searchsorted(self._members, hashes[likely])
        return likely[self._members.take(places, mode="clip") == hashes[likely]]
