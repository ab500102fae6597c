"""Tests for SimHash connected components against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    to_multiset,
    find_components,
    documents,
    generate_text,
    table,
    with_edge_case_rows,
)
from varve.llm import simhash
from varve.llm.queries import document_clusters
from varve.llm.tables import DOCUMENTS


def reference_fingerprint(text):
    words = re.findall(
        r"\S+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), re.ASCII
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_hamming_components(values, radius=3):
    edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return find_components(values, edges)


def reference_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_hamming_components({value for _, value in fingerprints})
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in rows_with_id if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@given(st.text(st.sampled_from("aAbÉé😀 \t\n\x0b\x1c\x85\u00a0")))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@given(st.integers(0, 34), st.sets(st.integers(0, 63), max_size=3))
def test_fingerprints_within_radius_share_a_group(n_bits, flipped_bits):
    masks = simhash.group_masks(n_bits, 3)
    assert all(mask.bit_count() >= n_bits for mask in masks)
    assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize(
    ("radius", "group_rows", "tile_rows"), [(3, 10_000, 7), (2, 20, 1_000)]
)
def test_tiling_preserves_connected_components(spark, radius, group_rows, tile_rows):
    rng = random.Random(1)
    values = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(30))]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    fingerprints_df = table(
        spark, [(value,) for value in set(values)], "fingerprint long"
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, radius, group_rows, tile_rows
    ).collect()
    assert find_components(set(values), edges) == find_hamming_components(
        set(values), radius
    )


def test_clustering_and_deduplication_handle_edge_cases(spark):
    long_text = generate_text(1, 3_000)
    texts = [
        generate_text(2, 50),
        long_text,
        long_text.upper(),
        *(f"{long_text} {i}" for i in range(5)),
    ]
    rows = with_edge_case_rows(texts)
    docs = documents(spark, rows)
    expected = reference_components(rows)

    actual = simhash.simhash_components(docs).collect()
    assert to_multiset(
        (i, value % 2**64, min_id) for i, value, min_id in actual
    ) == to_multiset(expected)

    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    components = find_hamming_components({value for _, value, _ in expected})
    expected_deduped = {
        (min(components[value]), min_id) for _, value, min_id in expected
    }
    actual_deduped = [
        (min(components[reference_fingerprint(row.text)]), row.doc_id)
        for row in deduped_df.collect()
    ]
    assert to_multiset(actual_deduped) == to_multiset(expected_deduped)


def test_document_clusters_matches_pairwise_reference(spark, small_dir):
    rows = DOCUMENTS.read(spark, small_dir).select("doc_id", "text").collect()
    expected = [
        (i, f"{value:016x}", min_id) for i, value, min_id in reference_components(rows)
    ]
    assert to_multiset(document_clusters(spark, small_dir)) == to_multiset(expected)


def test_empty_input(spark):
    assert simhash.simhash_components(documents(spark, [])).isEmpty()
