"""Helpers for building small synthetic test corpora."""

import random

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_text(seed, num_words, vocabulary=5000):
    """Generate ``num_words`` words of synthetic text."""
    rng = random.Random(seed)
    syllables = "ba ke lo mi nu ra sé ti vo wü".split()
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def documents(spark, texts):
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(3)


def collect_by_id(df, key="doc_id"):
    """Collect rows as dicts sorted by ``key``."""
    return df.toArrow().sort_by(key).to_pylist()


def to_intervals(positions):
    """Merge consecutive positions into half-open intervals."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]


def find_repeated_positions(sequences, window_size):
    """Find the positions covered by duplicate windows in each sequence, using brute force."""
    occurrences_by_window = {}
    for index, sequence in enumerate(sequences):
        for start in range(len(sequence) - window_size + 1):
            occurrences_by_window.setdefault(
                sequence[start : start + window_size], []
            ).append((index, start))
    covered = [set() for _ in sequences]
    for occurrences in occurrences_by_window.values():
        for index, start in occurrences if len(occurrences) > 1 else ():
            covered[index].update(range(start, start + window_size))
    return covered
