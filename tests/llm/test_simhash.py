"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from milewright.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpora import documents, make_edge_case_documents, prose, split_words
from tests.support import make_df, collect_sorted_tuples


def reference_fingerprint(text):
    words = split_words(text)
    starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def make_near_duplicates():
    words = prose(7, 600).split()
    return [
        (300 + n, " ".join(["changed"] * (3 * n) + words[3 * n :])) for n in range(4)
    ] + [(310 + n, " ".join(words[: -4 * n - 1])) for n in range(12)]


def test_groups_match_brute_force_reference(spark, either_limits):
    rows = make_edge_case_documents() + make_near_duplicates()
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct = {bits for _, bits in fingerprints}
    components = reference_components(distinct, find_pairs_within_radius(distinct, 4))
    sorted_by_id = sorted(pair for pair in fingerprints if pair[0] is not None)
    expected = [
        (
            doc_id,
            bits,
            next(
                (
                    other_id
                    for other_id, other_bits in sorted_by_id
                    if other_bits in components[bits]
                ),
                None,
            ),
        )
        for doc_id, bits in fingerprints
    ]
    actual = collect_sorted_tuples(
        group_near_duplicates(documents(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert max(map(len, components.values())) > 5
    assert Counter(
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual
    ) == Counter(expected)


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_skewed_buckets_preserve_connected_components(spark, tight_limits, radius):
    rng = random.Random(1)
    centre = 0x5A5A_1234_F00D_BEEF
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(500)
    }
    signed = [bits - 2**64 * (bits >> 63) for bits in cluster]
    edges = collect_sorted_tuples(
        find_spanning_edges(make_df(spark, zip(signed), "fingerprint long"), radius)
    )
    assert reference_components(signed, edges) == reference_components(
        signed, find_pairs_within_radius(signed, radius)
    )


@given(st.sets(st.integers(0, 63), max_size=4))
def test_any_four_bits_are_excluded_by_a_mask_and_a_refined_mask(positions):
    diff_bits = sum(1 << position for position in positions)
    [mask, *_] = [mask for mask in build_covering_masks(4) if not mask & diff_bits]
    refined_masks = [
        refined
        for refined in build_covering_masks(4, fixed=mask)
        if not refined & diff_bits
    ]
    assert refined_masks and all(
        (refined % 2**64).bit_count() >= 47 for refined in refined_masks
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = prose(3, 2000)
    near_duplicates = [(5, text), (5, text), (5, text + " more"), (9, text.upper())]
    docs = documents(spark, [*near_duplicates, (7, None), (8, " "), (1, "own")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [(1,), (5,), (7,)]
