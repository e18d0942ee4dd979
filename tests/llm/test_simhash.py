"""Tests for SimHash and its index against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenkeel.llm.gray_index import GrayIndex
from evenkeel.llm.hamming_links import (
    gray_rank,
    build_routing_masks,
    find_spanning_edges,
)
from evenkeel.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.compare import collect_sorted
from tests.llm.corpus import LONG_TEXT, documents, make_edge_case_documents, prose


def by_definition(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def brute_force_close_pairs(codes: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in codes
        for b in codes
        if a > b and ((codes[a] ^ codes[b]) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_codes(seed: int) -> list[int]:
    """Generate signed 64-bit codes: a dense cluster, a chain with Hamming steps of 4 or 5, and outliers."""
    rng = random.Random(seed)
    centroid = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 26)
    codes = [
        centroid ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randrange(9)))
        for _ in range(500)
    ]
    for _ in range(150):
        codes.append(
            codes[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 4, 5])))
        )
    return sorted(
        {
            code - 2**63
            for code in [
                *codes,
                *(rng.getrandbits(64) for _ in range(200)),
                0,
                2**64 - 1,
            ]
        }
    )


@given(st.text("aAbBÉé \t\n\x0b\x0c\r\x1c ", max_size=40))
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) % 2**64 == by_definition(text)


def test_simhash_counters_do_not_overflow_on_long_text():
    for text in (LONG_TEXT, "again " * 70_000):
        assert simhash(text.encode()) % 2**64 == by_definition(text)


def test_gray_rank_inverts_gray_encoding(spark):
    expected_ranks = [*range(9), *range(2**63 - 4, 2**63 + 4), 2**64 - 1]
    codes = [(((rank ^ rank >> 1) ^ 2**63) - 2**63,) for rank in expected_ranks]
    ranks = (
        spark.createDataFrame(codes, "code long")
        .select(gray_rank(F.col("code")))
        .collect()
    )
    assert [rank + 2**63 for (rank,) in ranks] == expected_ranks


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**5, 10**8, 10**11])
)
def test_close_codes_share_a_bucket_at_any_corpus_size(flipped_bits, code_count):
    assert any(
        sum(1 << bit for bit in flipped_bits) & mask == 0
        for mask in build_routing_masks(code_count, 4, 256)
    )


def test_index_matches_brute_force_within_each_group():
    codes = make_clustered_codes(1)
    group_sizes = [1, 300, 2, len(codes) - 303]
    group_ids = np.repeat(range(4), group_sizes)
    batches = GrayIndex(np.array(codes), np.array(group_sizes)).close_pairs(4)
    actual_pairs = sorted(
        pair
        for later, earlier in batches
        for pair in zip(later.tolist(), earlier.tolist(), strict=True)
    )
    assert actual_pairs == [
        (a, b)
        for a, b in brute_force_close_pairs(dict(enumerate(codes)), 4)
        if group_ids[a] == group_ids[b]
    ]


@pytest.mark.parametrize(
    ("distance", "sizes"),
    [(4, {}), (4, {"tile_codes": 5}), (3, {"cell_codes": 0.001}), (0, {})],
    ids=["plain", "cells of many tiles", "wide masks", "no distance"],
)
def test_spanning_edges_preserve_connected_components(spark, distance, sizes):
    codes = make_clustered_codes(2)
    edges = find_spanning_edges(
        spark.createDataFrame([(code,) for code in codes], "code long"),
        distance,
        **sizes,
    ).collect()
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(
        codes, brute_force_close_pairs({c: c for c in codes}, distance)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    base = prose(700, 1)
    variants = [f"{base} {prose(n, n)}" for n in range(60)]
    texts = [prose(50, seed) for seed in range(2, 30)] + variants + [base.upper()] * 40
    codes = dict(enumerate(map(by_definition, texts)))
    roots = reference_connected_components(codes, brute_force_close_pairs(codes, 4))
    assert 28 < len(set(roots.values())) < 80
    assert collect_sorted(
        group_near_duplicates(documents(spark, texts)).drop("row_key")
    ) == [
        (doc_id, f"{code:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, code in codes.items()
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        deduplicated_df.collect()
    ) <= set(docs.collect())
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (None,),
        (-(2**63),),
        (1,),
        (4,),
        (5,),
        (5,),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
