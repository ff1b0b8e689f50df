"""Test SimHash fingerprints against a reference implementation and groups against all-pairs search."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df
from vivier.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_near_duplicate_groups(fingerprints, max_distance: int) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


@given(st.text("aAbÉé \n\t 😀", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) & ALL_BITS == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "crowded"), [(0, 256), (1, 256), (2, 256), (2, 2), (3, 20)]
)
def test_edges_yield_same_components_as_all_pairs_search(spark, distance, crowded):
    rng, fingerprints = random.Random(distance), {0, ALL_BITS}
    for _ in range(12):
        center = rng.getrandbits(64)
        variable_bits = rng.sample(range(64), rng.randint(8, 64))
        for _ in range(80):
            flipped_bits = rng.sample(variable_bits, rng.randint(1, 5))
            fingerprints.add(center ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()

    fingerprints_df = make_df(
        spark, "fingerprint long", [{"fingerprint": value} for value in fingerprints]
    )
    edges = build_similarity_edges(fingerprints_df, distance, crowded).collect()
    assert reference_components(fingerprints, edges) == reference_near_duplicate_groups(
        fingerprints, distance
    )


def make_near_duplicate_rows() -> list[tuple]:
    long_text = prose(9, 3000)
    near_duplicates = [f"{long_text} {suffix}" for suffix in ("x", "y z", "The End")]
    return [
        *enumerate(
            [
                *map(prose, range(10, 30)),
                *near_duplicates,
                long_text.upper(),
                *[prose(10)] * 300,
            ]
        )
    ]


def test_groups_match_brute_force(spark, as_if_large):
    rows = [*make_near_duplicate_rows(), *make_edge_case_rows()]
    fingerprints = [reference_fingerprint(row[1] or "") for row in rows]
    groups = reference_near_duplicate_groups(set(fingerprints), 2)

    def get_min_doc_id(value: int) -> int | None:
        ids = [
            row[0] for row, other in zip(rows, fingerprints) if other in groups[value]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    result_rows = find_near_duplicate_groups(
        with_conflicting_columns(corpus(spark, rows))
    ).collect()
    unsigned_rows = [
        (doc_id, value & ALL_BITS, group) for doc_id, value, group in result_rows
    ]
    expected = [
        (row[0], value, get_min_doc_id(value)) for row, value in zip(rows, fingerprints)
    ]
    assert sort_rows(unsigned_rows) == sort_rows(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = with_conflicting_columns(
        corpus(spark, [*make_near_duplicate_rows(), *make_edge_case_rows()])
    )
    groups = reference_near_duplicate_groups(
        {reference_fingerprint(row.text or "") for row in docs.collect()}, 2
    )
    deduplicated_df = drop_near_duplicates(docs)

    retained_groups = [
        groups[reference_fingerprint(row.text or "")]
        for row in deduplicated_df.collect()
    ]
    assert (
        len(retained_groups) == len(set(retained_groups)) == len(set(groups.values()))
    )
    assert set(range(21)) <= {row.doc_id for row in deduplicated_df.collect()}
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).isEmpty()
