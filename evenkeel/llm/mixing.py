"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The budget is a number of blocks, allocated to sources in order of highest quotient. Each shard
takes the next equal slice of that sequence, which gives it an integer quota per source and prevents
rounding errors from accumulating across shards.

The seed determines which blocks are sampled. Each source's documents are shuffled into a cyclic
stream of words that is split into blocks, and the shards consume their quotas from it in order. As
a result, no document repeats until all have been used once, and few documents are split.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from evenkeel.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from evenkeel.llm.arrays import count_below
from evenkeel.llm.documents import (
    WORD_PATTERN,
    fetch_documents,
    null_to_empty,
    full_row_key,
)
from evenkeel.llm.ranks import with_running_totals, seeded_fraction
from evenkeel.operators.reuse import checkpoint

MAX_SOURCES = 100_000
MAX_BLOCK_WORDS = 2048
MIN_BLOCKS_PER_SOURCE = 500

Weights = Mapping[str | None, float]


def build_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point with null last."""
    sources = [
        row.source for row in _collect_per_source(docs.select("source").distinct())
    ]
    return dict(zip(sources, itertools.cycle(pattern)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    shards: int = 8,
    block_words: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan which spans of each document to sample into the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``spans`` and ``row_key``
    for each input row.

    Sizes are word counts. The budget, ``budget_share`` of the total word count, is allocated to
    sources by weight, with each source capped at ``max_repeats`` times its size. ``spans`` lists the
    sampled ranges of the row, each with ``epoch``, ``shard``, ``first_word`` and ``words``. If
    ``block_words`` is not set, the block size is chosen so that the smallest target contains at
    least ``MIN_BLOCKS_PER_SOURCE`` blocks.

    Null is treated as a regular source, and sources without a weight are not sampled. Null, empty
    and blank texts have size 0 and no spans. Rows with null or duplicate IDs are each counted. Other
    columns are ignored, and empty input produces an empty result. One row per source is collected to
    the driver, so more than ``MAX_SOURCES`` sources raises ``ValueError``.
    """
    if min([budget_share, *weights.values()]) < 0 or min(max_repeats, shards) < 1:
        raise ValueError(
            "the budget and the weights must not be negative, and repeats and shards at least 1"
        )
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = checkpoint(
        docs.select(full_row_key(docs), "source", word_count.alias("size"))
    )
    source_sizes = _collect_per_source(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    )

    caps = [max_repeats * row.size for row in source_sizes]
    budget = Fraction(budget_share) * sum(row.size for row in source_sizes)
    targets = allocate_capped_shares(
        budget, [Fraction(weights.get(row.source, 0)) for row in source_sizes], caps
    )
    shard_ends = _compute_shard_boundaries(
        targets, caps, shards, block_words or _choose_block_size(targets)
    )
    quotas = docs.sparkSession.createDataFrame(
        [
            (row.source, float(target), ends)
            for row, target, ends in zip(source_sizes, targets, shard_ends, strict=True)
        ],
        "quota_source string, target double, shard_ends array<long>",
    )

    randomized = doc_sizes.withColumn(
        "draw", seeded_fraction(seed, "row_key.doc_id", "row_key.text_hash")
    )
    doc_offsets = with_running_totals(
        randomized, ["source"], "draw", ["row_key"], amount="size"
    )
    return doc_offsets.join(
        F.broadcast(quotas), F.col("source").eqNullSafe(F.col("quota_source"))
    ).select(
        "row_key.doc_id",
        "source",
        "size",
        F.col("total").alias("source_size"),
        "target",
        F.flatten(
            F.array_compact(
                F.transform(
                    F.sequence(F.lit(0), F.lit(max_repeats - 1)), _shard_overlap_spans
                )
            )
        ).alias("spans"),
        "row_key",
    )


def sampled_word_count() -> Column:
    """Return the number of words that a ``plan_mix`` row contributes to the mix, including repeats."""
    return F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span["words"]
    )


def mix_documents(docs: DataFrame, weights: Weights, **plan_kwargs) -> DataFrame:
    """Return full rows of ``docs``, each repeated as many times as ``plan_mix`` samples it.

    The document in which a source's last block ends is rounded to a whole number of copies.
    ``plan_kwargs`` are forwarded to ``plan_mix``.
    """
    num_copies = F.round(F.try_divide(sampled_word_count(), "size")).cast("int")
    sampled_keys = plan_mix(docs, weights, **plan_kwargs).select(
        F.explode(F.array_repeat("row_key", num_copies)).alias("row_key")
    )
    return fetch_documents(docs, sampled_keys, full_row_key(docs))


def _collect_per_source(df: DataFrame) -> list[Row]:
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh {MAX_SOURCES} sources at most; group them first"
        )
    return sorted(rows, key=lambda row: (row.source is None, row.source))


def _choose_block_size(targets: Sequence[Fraction]) -> int:
    min_target = min((target for target in targets if target > 0), default=0)
    return max(1, min(MAX_BLOCK_WORDS, min_target // MIN_BLOCKS_PER_SOURCE))


def _compute_shard_boundaries(
    targets: Sequence[Fraction], caps: Sequence[int], shards: int, block_words: int
) -> list[list[int]]:
    """For each source, return the word offsets in its stream at which each shard's quota ends."""
    total_blocks = round(sum(targets) / block_words)
    block_caps = [math.ceil(Fraction(cap, block_words)) for cap in caps]
    cumulative_blocks = [
        apportion_sainte_lague(
            targets, total_blocks * (shard + 1) // shards, block_caps
        )
        for shard in range(shards)
    ]
    return [
        [count * block_words for count in counts]
        for counts in zip(*cumulative_blocks, strict=True)
    ]


def _shard_overlap_spans(epoch: Column) -> Column:
    """Return the spans where shard quotas overlap a document in the given epoch, or null if there are none."""
    shard_ends = F.col("shard_ends")
    doc_start = epoch * F.col("total") + F.col("before")
    doc_end = F.least(doc_start + F.col("size"), F.element_at(shard_ends, -1))

    def build_span(shard: Column) -> Column:
        span_start = F.greatest(doc_start, F.get(shard_ends, shard - 1))
        return F.struct(
            epoch.alias("epoch"),
            shard.alias("shard"),
            (span_start - doc_start).alias("first_word"),
            (F.least(doc_end, shard_ends[shard]) - span_start).alias("words"),
        )

    overlaps = F.transform(
        F.sequence(
            count_below(shard_ends, doc_start + 1), count_below(shard_ends, doc_end)
        ),
        build_span,
    )
    return F.when(
        doc_start < doc_end, F.filter(overlaps, lambda overlap: overlap["words"] > 0)
    )
