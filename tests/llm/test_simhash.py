"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from feedtide.llm import plans
from feedtide.llm.simhash import (
    near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from feedtide.sources.literals import create_arrow_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_lowercase_words,
    create_numbered_documents,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path, collect_sorted_rows


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_some_mask_excludes_all_differing_bits_within_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        differing_bits = sum(1 << bit for bit in bits)
        assert any(not mask & differing_bits for mask in masks)


def test_fingerprints_match_reference_for_edge_cases_tied_bits_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "four words tie bits", "a a a a a", prose(0, 70_000)]
    expected = [
        (doc_id, signed(compute_reference_fingerprint(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        create_numbered_documents(spark, texts).select("doc_id", simhash("text")),
        expected,
    )


def test_oversized_buckets_preserve_connectivity_without_emitting_all_pairs(spark):
    rng, centre = random.Random(1), 0xF0E1D2C3B4A59687
    neighbours = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(700)
    }
    fingerprints = sorted(
        map(
            signed,
            neighbours
            | {centre ^ low_bits for low_bits in range(128)}
            | {0, 3, 2**64 - 1},
        )
    )
    edges = collect_sorted_rows(
        near_duplicate_edges(
            create_arrow_dataframe(spark, zip(fingerprints), "fingerprint long"),
            max_bucket=16,
        )
    )
    near_duplicate_pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if hamming_distance(a, b) <= 2
    ]
    assert set(edges) < set(near_duplicate_pairs)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_duplicate_pairs
    )


def test_sample_groups_match_pairwise_comparison(spark):
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"])
        for row in read_sample_table("documents")
    }
    near_duplicate_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    groups = find_connected_components(fingerprints, near_duplicate_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows_equal(
        plans.near_duplicates(spark, get_dataset_path("sf0.01")), expected
    )


@pytest.fixture
def odd_documents(spark):
    duplicates = [
        (None, prose(1)),
        (5, prose(1)),
        (3, prose(1).upper()),
        (3, prose(1).upper()),
        (5, prose(2)),
    ]
    documents_df = create_documents_df(
        spark, [*duplicates, (None, prose(3)), (None, prose(3)), (8, None), (7, " ")]
    )
    return with_conflicting_columns(documents_df, "fingerprint", "key", "component_id")


def test_assigns_groups_to_null_ids_duplicate_rows_and_blank_texts(odd_documents):
    groups_df = near_duplicate_groups(odd_documents).drop("fingerprint")
    duplicates = [(None, 3, 4), (5, 3, 4), (3, 3, 4), (3, 3, 4)]
    assert_rows_equal(
        groups_df,
        [
            *duplicates,
            (5, 5, 1),
            (None, None, 2),
            (None, None, 2),
            (8, 7, 2),
            (7, 7, 2),
        ],
    )


def test_deduplication_keeps_one_row_per_group(odd_documents):
    expected = [(3, prose(1).upper()), (5, prose(2)), (None, prose(3)), (7, " ")]
    assert_rows_equal(
        drop_near_duplicates(odd_documents),
        [(*row, "mine", "mine", "mine") for row in expected],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(near_duplicate_groups(create_numbered_documents(spark, [])), [])
