"""The array routines inside tasks agree with their plain definitions."""

import random
import re
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
import xxhash

from starmill.llm import logistic
from starmill.llm.arrays import HashSet
from starmill.llm.hashing import BASE, hash_slices, window_hashes
from starmill.llm.min_cut import find_source_side
from starmill.llm.suffix_array import permuted_lcp_array, suffix_array
from starmill.llm.words import ALPHANUMERIC_LOWER, WHITESPACE_TO_SPACE, TokenizedBlock


def test_slices_of_every_length_hash_as_xxh64():
    data = random.Random(1).randbytes(90)
    starts, stops = np.triu_indices(len(data) + 1)
    expected = [xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(starts, stops)]
    assert hash_slices(data, starts, stops).view(np.uint64).tolist() == expected


@pytest.mark.parametrize("length", [1, 3, 20, 21, 50])
def test_window_hashes_are_the_polynomial_of_their_tokens(length):
    tokens = np.random.default_rng(2).integers(0, 2**63, 20)
    expected = [
        sum(
            int(token) * BASE**power
            for power, token in enumerate(tokens[at : at + length][::-1])
        )
        for at in range(len(tokens) - length + 1)
    ]
    assert window_hashes(tokens, length).view(np.uint64).tolist() == [
        h % 2**64 for h in expected
    ]


@pytest.mark.parametrize(
    ("rule", "pattern", "fold"),
    [
        (WHITESPACE_TO_SPACE, rb"[^ \t-\r]+", bytes),
        (ALPHANUMERIC_LOWER, rb"[0-9a-z\x80-\xff]+", bytes.lower),
    ],
)
def test_words_follow_their_rule(rule, pattern, fold):
    texts = [b"", b"  ", b"One", "Zwei\x0bÄpfel x, 3_4 ".encode(), bytes(range(256))]
    words = TokenizedBlock(texts, rule)
    expected = [re.findall(pattern, fold(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings(np.arange(words.counts.sum())).to_pylist() == sum(
        expected, []
    )
    assert words.joined()[0] == b"".join(word + b" " for word in sum(expected, []))


@pytest.mark.parametrize("size", [0, 1, 300])
def test_a_hash_set_finds_exactly_its_members(size):
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63, 5000)
    assert HashSet(hashes[:size]).find(hashes).tolist() == list(range(size))


def _generate_byte_strings():
    pick = random.Random(4)
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from [
        b"",
        b"\0",
        b"\0" * 50,
        b"mississippi",
        b"ab" * 700,
        bytes(range(256))[::-1],
    ]
    yield from [fibonacci[-1], pick.randbytes(700) * 3]
    for size in range(1, 150):
        yield bytes(pick.choices(b"\0a\xff"[: size % 3 + 1], k=size))


def test_suffix_arrays_and_common_prefixes_match_plain_sorting():
    for data in _generate_byte_strings():
        order = sorted(range(len(data)), key=lambda start: data[start:])
        assert suffix_array(data).tolist() == order
        shared = [0] * len(data)
        for before, start in zip(order, order[1:]):
            shared[start] = len(commonprefix([data[before:], data[start:]]))
        assert permuted_lcp_array(data, np.array(order, int)).tolist() == shared


def test_the_cut_is_the_smallest_best_of_all_labellings():
    pick = random.Random(5)
    for size in list(range(9)) * 40:
        gains = [pick.randint(-9, 9) for _ in range(size)]
        pairs = [pair for pair in combinations(range(size), 2) if pick.random() < 0.4]
        edges = [(a, b, pick.randint(0, 8)) for a, b in pairs]
        worth = {
            chosen: sum(gains[node] for node in chosen)
            - sum(weight for a, b, weight in edges if (a in chosen) != (b in chosen))
            for count in range(size + 1)
            for chosen in combinations(range(size), count)
        }
        assert tuple(find_source_side(gains, edges)) == max(worth, key=worth.get)


def test_logistic_regression_recovers_its_weights():
    draws = np.random.default_rng(6)
    features = draws.normal(size=(20_000, 2))
    weights = np.array([2.0, -1.0, 0.5])
    labels = draws.random(len(features)) < logistic.sigmoid(
        logistic.predict(weights, features)
    )
    assert logistic.fit(features, labels, 0.01) == pytest.approx(weights, abs=0.1)
    assert logistic.fit(features[:0], labels[:0], 1.0, weights) == pytest.approx(
        weights
    )
