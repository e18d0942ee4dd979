"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition is a leaf and is first deduplicated locally. In round r, every block of
``fan_in ** r`` partitions sends its runs to the first partition of the block, as in a binomial tree
of that radix. The runs are merged into one sorted run with a single entry per text, which holds
the ID to keep and the duplicate count.

Digests are hash-partitioned into buckets (lanes), each with its own merge tree, so run size does
not grow with the corpus and each root receives only one bucket. A merge sees at most ``fan_in``
entries per text, no matter how many duplicates it has.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.documents import claim, fetch_documents, null_to_empty, row_key
from evenkeel.operators.reuse import broadcast_if_small, checkpoint

KeepStrategy = Literal["smallest", "largest"]


def group_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    fan_in: int = 4,
    lane_rows: int = 512,
) -> DataFrame:
    """Group documents with byte-identical text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for
    each input row.

    At every level, two entries are merged only if their digest, length and secondary hash all
    match. The texts in each group are then compared byte by byte, so a hash collision raises
    ``ValueError`` instead of silently dropping a document.

    Null text is treated as empty. A row with a null ID is kept only if its group has no non-null
    ID. Duplicate rows are all counted, and exactly one row per group is ``kept``. Other columns
    are ignored, and empty input produces an empty result.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    digests = checkpoint(
        docs.select(
            row_key(),
            _identity(),
            claim(keep == "largest"),
            F.spark_partition_id().alias("holder"),
        )
    )
    row_count, max_partition_id = digests.agg(
        F.count("*"), F.coalesce(F.max("holder"), F.lit(0))
    ).first()

    block_size = fan_in
    runs = _merge_run_blocks(
        _build_leaf_runs(digests, lanes=row_count // lane_rows + 1), block_size, fan_in
    )
    while block_size <= max_partition_id:
        block_size *= fan_in
        runs = _merge_run_blocks(runs, block_size, fan_in)

    winner_rank = F.col("winner.rank")
    grouped = checkpoint(
        digests.join(runs.select(F.inline("run")), "identity").select(
            "row_key.doc_id",
            (F.bitwise_not(winner_rank) if keep == "largest" else winner_rank).alias(
                "keep_id"
            ),
            F.col("copies").alias("group_size"),
            (F.col("claim") == F.col("winner")).alias("kept"),
            F.lower(F.hex("identity.digest")).alias("text_sha256"),
            "row_key",
        )
    )
    _check_hash_collisions(docs, grouped)
    return grouped


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate ``docs`` by text, returning the rows kept by ``group_exact_duplicates`` with all columns."""
    return fetch_documents(
        docs,
        group_exact_duplicates(docs, keep).filter("kept").select("row_key"),
        row_key(),
    )


def _identity() -> Column:
    text = null_to_empty("text")
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("size"),
        F.xxhash64(text).alias("witness"),
    ).alias("identity")


def _build_leaf_runs(digests: DataFrame, lanes: int) -> DataFrame:
    """Build a single-entry run per distinct text in each partition, aggregating duplicates before the shuffle."""
    entries = digests.groupBy("holder", "identity").agg(
        F.min("claim").alias("winner"), F.count("*").alias("copies")
    )
    bucket = F.pmod(F.xxhash64("identity.digest"), F.lit(lanes))
    return entries.select(
        "holder",
        bucket.alias("lane"),
        F.array(F.struct("identity", "winner", "copies")).alias("run"),
    )


def _merge_run_blocks(runs: DataFrame, block: int, fan_in: int) -> DataFrame:
    """Merge the runs of each hash bucket within blocks of ``block`` partitions."""
    target_partition = F.col("holder") - F.col("holder") % block
    merged = F.col("merged")

    # After sorting, entries for the same text are adjacent and the first identifies the row to keep.
    def combine_duplicates(entry: Column, index: Column) -> Column:
        total_copies = F.aggregate(
            F.slice(merged, index + 2, fan_in - 1),
            entry["copies"],
            lambda acc, other: acc
            + F.when(other["identity"] == entry["identity"], other["copies"]).otherwise(
                0
            ),
        )
        is_duplicate = F.get(merged, index - 1)["identity"].eqNullSafe(
            entry["identity"]
        )
        return F.when(~is_duplicate, entry.withField("copies", total_copies))

    return (
        runs.groupBy(target_partition.alias("holder"), "lane")
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("merged"))
        .select(
            "holder",
            "lane",
            F.array_compact(F.transform(merged, combine_duplicates)).alias("run"),
        )
    )


def _check_hash_collisions(docs: DataFrame, grouped: DataFrame) -> None:
    duplicate_keys = broadcast_if_small(
        grouped.filter("group_size > 1").select("row_key", "text_sha256").distinct()
    )
    texts = docs.select(row_key(), null_to_empty("text").alias("text")).join(
        duplicate_keys, "row_key"
    )
    groups = texts.groupBy("text_sha256").agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    collision = groups.filter("differ").agg(F.min("text_sha256")).first()[0]
    if collision is not None:
        raise ValueError(f"different texts share the digest {collision}")
