"""Shard a corpus by proportional stratified interleaving, preserving its source distribution in each shard.

Rows are ranked within each source in seeded random order. Dividing the rank by the source's row count
spreads every source evenly from 0 to 1, so sorting by that fraction interleaves the sources and any
contiguous range preserves their proportions. The result is split into equal ranges, one per shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.documents import (
    fetch_documents,
    hash_if_null_id,
    unpack_struct,
    full_row_key,
)
from evenkeel.llm.ranks import with_running_totals, seeded_fraction


def assign_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) to ``df``, which must have ``doc_id`` and ``source``.

    Shard sizes differ by at most one row, and slots are consecutive from 0. All columns pass through
    two shuffles, so drop the text column first, as ``write_shards`` does.

    Null is treated as a regular source. Rows are ordered by a hash of their id, or of their content if the
    id is null, and duplicate rows each get a slot. Existing ``shard`` and ``slot`` columns are overwritten.
    With fewer rows than shards, some shards are empty; empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = seeded_fraction(seed, "doc_id", hash_if_null_id(df)).alias("draw")
    keyed = df.select("doc_id", "source", sort_key, F.struct("*").alias("row"))
    ranked = with_running_totals(keyed, ["source"], "draw", ["doc_id"])

    # Give each source its own seeded offset. Otherwise all single-row sources would land in the same shard.
    fraction = (F.col("before") + seeded_fraction(seed, "source")) / F.col("total")
    interleaved = with_running_totals(
        ranked.select("source", fraction.alias("fraction"), "row"),
        [],
        "fraction",
        ["source"],
    )

    assigned = interleaved.withColumn(
        "shard", F.expr(f"int(before * {num_shards} div total)")
    ).withColumn(
        "slot", F.expr(f"before - (shard * total + {num_shards - 1}) div {num_shards}")
    )
    return unpack_struct(assigned, "row", "shard", "slot")


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Write ``docs`` as Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    key = full_row_key(docs)
    assignments = assign_shards(docs.select("doc_id", "source", key), num_shards, seed)
    sharded_docs = fetch_documents(
        docs, assignments.select("row_key", "shard", "slot"), key
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
