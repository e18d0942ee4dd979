"""Point-in-interval join that scales even when the intervals of a key overlap heavily."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import named
from evenkeel.operators.reuse import checkpoint


def interval_join(
    probes: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    at: str,
    first: str,
    last: str,
) -> DataFrame:
    """Left-join each probe row to the latest-starting interval with the same key that contains ``at``.

    An interval runs from timestamp ``first`` to ``last``, inclusive; ties go to the greatest values in the
    remaining columns. Probe-interval pairs are never materialized. As in a segment tree, each interval is
    decomposed into a few aligned blocks of 1, 2, 4, ... microseconds, each block keeps its top-ranked
    interval, and a probe looks up its enclosing block at each level. An interval is pruned first unless a
    probe falls in a block that it overlaps, at the smallest block size that could hold the interval.
    """
    interval_struct = f"struct({', '.join([first, *(name for name in intervals.columns if name not in (*key, first))])})"
    bounded_intervals = checkpoint(
        intervals.select(
            *key,
            *named(
                _span=interval_struct,
                low=f"unix_micros({first})",
                high=f"unix_micros({last}) + 1",
            ),
        )
        .filter("low < high")
        .select("*", *named(height="int(ceil(log2(high - low)))"))
    )
    heights = bounded_intervals.agg(F.collect_set("height")).first()[0]
    block_key = [*key, "_level", "_block"]
    probe_blocks = (
        probes.select(*key, at)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {max(heights, default=0)})) AS _level")
        .select("*", *named(_block=f"shiftright(unix_micros({at}), _level)"))
    )
    overlapping_blocks = (
        "sequence(shiftright(low, height), shiftright(high - 1, height))"
    )
    candidate_intervals = (
        bounded_intervals.selectExpr(
            "*", "height AS _level", f"explode({overlapping_blocks}) AS _block"
        )
        .join(
            probe_blocks.filter(F.col("_level").isin(heights))
            .select(*block_key)
            .distinct(),
            block_key,
            "left_semi",
        )
        .select(*bounded_intervals.columns)
    )
    # At each level, only an unpaired block at either end of the interval is not covered by a parent block.
    boundary_blocks = "array_compact(array(IF(lowest & 1 = 1, lowest, NULL), IF(beyond & 1 = 1, beyond - 1, NULL)))"
    interval_blocks = (
        candidate_intervals.selectExpr("*", "explode(sequence(0, height)) AS _level")
        .select(
            "*",
            *named(
                lowest="-shiftright(-low, _level)", beyond="shiftright(high, _level)"
            ),
        )
        .filter("lowest < beyond")
        .selectExpr(*key, "_span", "_level", f"explode({boundary_blocks}) AS _block")
        .groupBy(*block_key)
        .agg(*named(_span="max(_span)"))
    )
    matches = (
        probe_blocks.join(checkpoint(interval_blocks), block_key)
        .groupBy(*key, at)
        .agg(*named(_span="max(_span)"))
    )
    return probes.join(matches.select(*key, at, "_span.*"), [*key, at], "left")
