"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index."""

import itertools
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.components import connected_components
from evenkeel.llm.documents import claim, fetch_documents, apply_text_udf, row_key
from evenkeel.llm.hamming_links import find_spanning_edges
from evenkeel.operators.reuse import checkpoint

HASH_SEED = 42
# The largest batch that cannot overflow a uint16 counter.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in over half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Shingles are joined with single spaces and
    weighted by frequency. A text shorter than ``shingle_words`` is one shingle; one with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``kept`` and ``row_key``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. The
    component id is the smallest id in the connected component. Fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint 0 and are matched normally. ``component_id`` is null only
    if every id in the component is null. Exactly one row per component is ``kept``, even among duplicate rows.
    Other columns are ignored; empty input gives an empty result.
    """
    fingerprint = apply_text_udf(
        partial(simhash, shingle_words=shingle_words), "text", "long"
    )
    hashed_docs = checkpoint(docs.select(row_key(), fingerprint.alias("code"), claim()))
    fingerprints = checkpoint(
        hashed_docs.groupBy("code").agg(F.min("claim").alias("claim"))
    )

    roots = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "code")
    components = checkpoint(
        fingerprints.join(roots, "code", "left").withColumn(
            "root", F.coalesce("root", "code")
        )
    )
    # Checkpoint so that AQE can split the skewed join when one component holds much of the corpus.
    representatives = checkpoint(
        components.groupBy("root").agg(F.min("claim").alias("winner"))
    )
    return hashed_docs.join(
        components.drop("claim").join(representatives, "root"), "code"
    ).select(
        "row_key.doc_id",
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("winner.rank").alias("component_id"),
        (F.col("claim") == F.col("winner")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs`` to the row that ``group_near_duplicates`` keeps per component, preserving all columns."""
    representatives = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "kept"
    )
    return fetch_documents(docs, representatives.select("row_key"), row_key())
