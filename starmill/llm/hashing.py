"""Vectorized XXH64 hashing of buffer slices and Rabin-Karp hashing of sliding windows."""

from __future__ import annotations

import numpy as np
import xxhash

# The seed of Spark's xxhash64, and the five primes of the XXH64 specification.
SEED = 42
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

# Polynomial hash bases: odd multipliers with well-distributed bits.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


def lanes(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def _rotate(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the signed XXH64 hash of each ``data[start:stop]``, matching Spark's ``xxhash64``.

    Slices under 32 bytes (most words and shingles) use a vectorized XXH64 short-input path.
    """
    hashes = np.empty(len(starts), np.uint64)
    is_short = stops - starts < 32
    hashes[is_short] = _hash_short(lanes(data), starts[is_short], stops[is_short])
    long_slices = zip(starts[~is_short].tolist(), stops[~is_short].tolist())
    digests = (
        xxhash.xxh64_intdigest(data[start:stop], SEED) for start, stop in long_slices
    )
    hashes[~is_short] = np.fromiter(digests, np.uint64)
    return hashes.view(np.int64)


def _hash_short(
    lane_view: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    lengths = (stops - starts).astype(np.uint8)
    state = lengths.astype(np.uint64) + (SEED + _P5)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate(lane_view[starts[rows] + offset] * _P2, 31) * _P1
        state[rows] = _rotate(state[rows] ^ lane, 27) * _P1 + _P4
    tail = lane_view[stops - (lengths & 7)]
    rows = np.flatnonzero((lengths & 4) > 0)
    state[rows] = _rotate(state[rows] ^ (tail[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    tail[rows] >>= 32
    for index in range(3):
        rows = np.flatnonzero((lengths & 3) > index)
        state[rows] = (
            _rotate(state[rows] ^ (tail[rows] >> 8 * index & 0xFF) * _P5, 11) * _P1
        )
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def window_hashes(tokens: np.ndarray, window_size: int, base: int = BASE) -> np.ndarray:
    """Return the Rabin-Karp hash, modulo 2**64, of each sliding window of token hashes.

    An odd base has a modular inverse, so the rolling hash can be computed as a difference of two
    prefix sums without a loop.
    """
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens.view(np.uint64) * _powers(pow(base, -1, 2**64), len(tokens)),
        out=sums[1:],
    )
    scale = _powers(base, len(tokens))[window_size - 1 :]
    return ((sums[window_size:] - sums[:-window_size]) * scale).view(np.int64)
