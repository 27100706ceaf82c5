"""Test SimHash clustering against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from starmill.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import collect_by_id, documents, generate_text


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, distance):
    """Return the smallest index in each fingerprint's connected component."""
    component_ids = {}
    for root in range(len(fingerprints)):
        queue = [root] if component_ids.setdefault(root, root) == root else []
        for index in queue:
            for candidate, value in enumerate(fingerprints):
                if (
                    candidate not in component_ids
                    and (value ^ fingerprints[index]).bit_count() <= distance
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return [component_ids[index] for index in range(len(fingerprints))]


def test_fingerprints_and_groups_match_brute_force(spark):
    base_text = generate_text(0, 900)
    texts = [
        None,
        "",
        " \t",
        "One",
        "ONE",
        "Ärger x",
        "ärger  X",
        "a b c d",
        "w" * 5000 + " b c",
    ]
    texts += [f"{base_text} {generate_text(seed, seed % 9)}" for seed in range(60)]
    texts += [generate_text(seed, 40) for seed in range(100, 130)] + [
        generate_text(1, 50_000)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    result = collect_by_id(near_duplicate_groups(documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in result] == fingerprints
    assert [row["component_id"] for row in result] == brute_force_clusters(
        fingerprints, 2
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(2, 256), (2, 16), (3, 256), (0, 256)]
)
def test_components_match_brute_force_for_chains_and_skewed_cells(
    spark, distance, cell_size
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints[-30:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(16) << 44 for _ in range(500)]
    fingerprints = list(dict.fromkeys(fingerprints))
    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints]

    components_df = fingerprint_components(
        make_df(spark, "fingerprint long", signed_rows), distance, cell_size
    )
    components = dict(collect_rows(components_df))
    first_seen = {}
    groups = [
        first_seen.setdefault(components.get(v, v), n)
        for n, (v,) in enumerate(signed_rows)
    ]
    assert groups == brute_force_clusters(fingerprints, distance)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 30) for seed in range(4))
    rows = [
        (5, text_a),
        (None, text_a),
        (4, text_a.upper().replace("É", "é").replace("Ü", "ü")),
    ]
    rows += [(6, text_b), (6, text_b), (6, text_c), (None, text_d), (7, None), (8, "")]
    docs_df = make_df(
        spark, "doc_id long, text string, fingerprint string, id string", rows
    )
    assert collect_rows(near_duplicate_groups(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, 4), (4, 4), (5, 4)],
        *[(6, 6), (6, 6), (6, 6), (7, 7), (8, 7)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == [(None,), (4,), (6,), (6,), (7,)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []
