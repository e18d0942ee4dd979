"""Test Order MinHash against a reference implementation, and check its sensitivity to text changes."""

import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from evenkeel.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose


def chained_hash(*parts: bytes) -> int:
    """Reproduce Spark's multi-column xxhash64, where each value's hash seeds the next."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def reference_fingerprint(
    text: str | None, kmer_words=5, tuple_size=2, slots=64
) -> str:
    pack_long = struct.Struct("<Q").pack
    word_hashes = [
        pack_long(chained_hash(word)) for word in (text or "").encode().split()
    ]
    seen, hashes = Counter(), []
    for end in range(max(len(word_hashes), 1)):
        kmer = (
            chained_hash(*reversed(word_hashes[max(0, end + 1 - kmer_words) : end + 1]))
            >> 32
        )
        hashes.append(
            chained_hash(pack_long(kmer << 32), struct.pack("<i", seen[kmer])) >> 32
            if seen[kmer]
            else kmer
        )
        seen[kmer] += 1
    fingerprint = ""
    for slot in range(slots):
        origin = slot * 2**32 // slots + 2**31
        in_hash_order = sorted(
            range(len(hashes)), key=lambda pos: (hashes[pos] - origin) % 2**32
        )
        in_text_order = sorted((in_hash_order[:tuple_size] * tuple_size)[:tuple_size])
        fingerprint += f"{chained_hash(*(pack_long(hashes[pos]) for pos in in_text_order)) % 2**16:04x}"
    return fingerprint


def test_fingerprints_match_reference(spark):
    texts = [
        "one",
        "one two",
        "la " * 300,
        "a b c " * 50 + "d",
        *(prose(words, words) for words in (5, 60, 900)),
    ]
    for params in ({}, {"kmer_words": 2, "tuple_size": 3, "slots": 8}):
        for row in fingerprint_documents(documents(spark, texts), **params).collect():
            assert row.fingerprint == reference_fingerprint(row.text, **params)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    rows = fingerprint_documents(docs_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and len(rows[0]) == len(docs_df.columns)
    expected = {
        text: reference_fingerprint(text) for text in {row.text for row in rows}
    }
    assert all(row.fingerprint == expected[row.text] for row in rows)
    assert expected[None] == expected[""] == expected[" \t\r\n"]
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    first, second = prose(600, 1), prose(600, 2)
    text = f"{first} {second}"
    variants = [
        text,
        f"{first} inserted {second}",
        f"{second} {first}",
        f"{text} {text}",
        prose(1200, 3),
    ]
    scores_df = documents(spark, variants).select(
        "doc_id",
        fingerprint_similarity(order_minhash("text"), order_minhash(F.lit(text))),
    )
    same, edited, reordered, doubled, unrelated = (
        similarity for _, similarity in sorted(scores_df.collect())
    )
    assert (
        same == 1
        and edited > 0.9
        and 0.3 < reordered < 0.7
        and 0.1 < doubled < 0.45
        and unrelated == 0
    )


def test_similarity_is_null_for_null_fingerprint(spark):
    pairs_df = spark.createDataFrame(
        [("aaaabbbb", "aaaacccc"), ("aaaa", None), (None, None)], "a string, b string"
    )
    assert [
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ] == [0.5, None, None]


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
