"""Test SimHash clustering against bitwise reference fingerprints and all-pairs comparison."""

import re
import tracemalloc
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ledgerwash.llm import jobs, simhash
from ledgerwash.llm.simhash import (
    LIST_SIZE,
    group_near_duplicates,
    build_posting_lists,
    build_spanning_edges,
)
from ledgerwash.scratch import stage
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    load_document_rows,
    texts_by_id,
)
from tests.support import assert_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text)
    )
    starts = range(max(len(words) - 2, min(1, len(words))))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def brute_force_clusters(rows):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in texts_by_id(rows).items()
    }
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 3
    )
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, edges
        ).items()
    ]


def collect_spanning_links(spark, fingerprints, max_distance, list_size):
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    return build_spanning_edges(df, max_distance, list_size).collect()


def test_simhash_dedup_matches_brute_force(spark, small_shop):
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_clusters(
            load_document_rows(small_shop)
        )
    ]
    assert_rows(jobs.simhash_dedup(spark, small_shop.folder), expected)


def compute_fingerprint(text):
    return int(np.packbits(simhash._majority_bits(text, 3)).view(np.uint64)[0])


@pytest.mark.parametrize("stretch", [1, 5, 40])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(simhash, "_STRETCH_BYTES", stretch)
    rng = Random(stretch)
    for length in [*range(12)] * 20 + [300] * 20:
        text = "".join(rng.choices("aBcÉ😀\xa0\x1c  \t\x0b\n", k=length))
        assert compute_fingerprint(text.encode()) == fingerprint(text)


def test_fingerprints_long_text_in_bounded_memory():
    text = b"a " * 400_000
    tracemalloc.start()
    bits, (_, peak_bytes) = compute_fingerprint(text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bits == fingerprint("a a a") and peak_bytes < 8 * 2**20


def test_edge_case_documents_match_brute_force_on_large_data_paths(spark, low_limits):
    rows = make_edge_case_documents()
    grouped = group_near_duplicates(create_documents_df(spark, rows)).collect()
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped
    )
    assert actual == brute_force_clusters(rows)
    assert sum(doc_id != component_id for doc_id, _, component_id in actual) >= 6


@pytest.mark.parametrize(("max_distance", "list_size"), [(3, 1), (3, 256), (5, 4)])
def test_preserves_connectivity_for_any_differing_bit_positions(
    spark, max_distance, list_size
):
    rng = Random(max_distance)
    fingerprints = set()
    for distance in (max_distance, max_distance + 1):
        for byte_indices in combinations(range(8), distance):
            base = rng.getrandbits(64)
            fingerprints |= {
                base,
                base ^ sum(1 << 8 * index + rng.randrange(8) for index in byte_indices),
            }
            fingerprints.add(base ^ (2**distance - 1))
    fingerprints = [value - 2**63 for value in fingerprints]
    pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    edges = collect_spanning_links(spark, fingerprints, max_distance, list_size)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )


def test_dense_cluster_is_connected_with_linear_edge_count(spark):
    fingerprints = [
        sum((n >> bit & 1) << 5 * bit for bit in range(12)) for n in range(2**12)
    ]
    edges = collect_spanning_links(spark, fingerprints, 3, 256)
    assert set(
        find_connected_components(fingerprints, ((b, a) for a, b in edges)).values()
    ) == {0}
    assert len(edges) <= 4 * len(fingerprints)


@pytest.mark.parametrize("max_distance", [1, 3])
def test_preserves_connectivity_when_posting_lists_cannot_be_split_by_byte(
    spark, max_distance
):
    rng, fingerprints = Random(1), set()
    for _ in range(150):
        base = rng.getrandbits(8 * max_distance)
        flipped_bits = rng.sample(
            range(8 * max_distance), max_distance + rng.randrange(2)
        )
        fingerprints |= {~base, ~base ^ sum(1 << bit for bit in flipped_bits)}
    pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert find_connected_components(
        fingerprints, collect_spanning_links(spark, fingerprints, max_distance, 1)
    ) == find_connected_components(fingerprints, pairs)


def test_posting_list_size_is_bounded_when_many_fingerprints_share_five_bytes(spark):
    fingerprints = np.random.default_rng(0).choice(2**24, 500_000, replace=False) << 40
    postings_df = stage(
        build_posting_lists(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
        )
    )
    list_sizes_df = postings_df.groupBy("mask", "value").count()
    assert list_sizes_df.selectExpr("max(count)").first()[0] <= 4 * LIST_SIZE

    neighbors = fingerprints[
        np.bitwise_count((fingerprints ^ fingerprints[0]).view(np.uint64)) <= 3
    ].tolist()
    query_keys_df = postings_df.where(
        postings_df.fingerprint == int(fingerprints[0])
    ).drop("fingerprint")
    candidates_df = postings_df.join(
        query_keys_df.hint("broadcast"), ["mask", "value"]
    ).select("fingerprint")
    assert len(neighbors) > 30 and {
        row[0] for row in candidates_df.collect()
    }.issuperset(neighbors)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()
