import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows_equal
from tests.llm.samples import edge_case_rows, generate_text, read_table_rows
from wardline.llm import queries
from wardline.llm.components import component_roots
from wardline.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def brute_force_component_roots(fingerprints, max_distance):
    """Map each key of `fingerprints` to the smallest key in its connected component by comparing all pairs."""
    components = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance and components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {key: min(component) for key, component in components.items()}


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_ball_hashing_components_match_brute_force(frame, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1, 2**63 - 1, -(2**63)]
    while len(fingerprints) < 60:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 4)))
        )
    roots_df = component_roots(
        find_similar_fingerprints(
            frame(zip(fingerprints), "fingerprint long"), distance
        )
    )
    expected = brute_force_component_roots(
        dict(zip(fingerprints, fingerprints)), distance
    )
    assert_rows_equal(
        roots_df, [pair for pair in expected.items() if len(set(pair)) > 1]
    )


def test_long_chain_forms_single_component(frame):
    nodes = random.Random(0).sample(range(100), 100)
    roots_df = component_roots(
        frame([*zip(nodes, nodes[1:]), (5, 5), (201, 200)], "one long, other long")
    )
    assert_rows_equal(roots_df, [(node, 0) for node in range(1, 100)] + [(201, 200)])


def test_near_duplicate_groups_for_edge_case_rows(corpus):
    rows = [
        *edge_case_rows(),
        (7, "Two\twords"),
        (6, "two WORDS"),
        (None, "two words"),
        (8, "one"),
    ]
    min_id_by_fingerprint = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        min_id_by_fingerprint.setdefault(fingerprint(text), doc_id)
    result = near_duplicate_groups(corpus(rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert_rows_equal(
        actual,
        [
            (doc_id, fingerprint(text), min_id_by_fingerprint[fingerprint(text)])
            for doc_id, text in rows
        ],
    )


def test_keeps_one_document_per_group(corpus):
    text = generate_text(20_000, "original")
    unique_rows = [
        (1, text),
        (2, generate_text(50, 2)),
        (None, generate_text(50, 3)),
        (4, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            corpus(
                [*unique_rows, *unique_rows, (5, f"{text} more"), (None, text), (6, "")]
            )
        ),
        corpus(unique_rows),
    )
    assert drop_near_duplicates(corpus([])).count() == 0


def test_job_matches_brute_force(spark, medium_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root_id)
        for doc_id, root_id in brute_force_component_roots(fingerprints, 2).items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, medium_dir), expected)
