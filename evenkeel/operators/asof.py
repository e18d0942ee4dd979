"""As-of joins: match each row to the nearest event in time with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import named
from evenkeel.operators.scan import max_before, min_after, prefix_scan_by_time


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    at: str,
    order: Sequence[str],
    since: Column | None = None,
) -> DataFrame:
    """Left-join each probe row to the latest event with the same key at or before ``at``.

    ``order`` lists the event timestamp column followed by any tie-breakers. If no probe is earlier
    than ``since``, pass it to aggregate all older events into one row per key before the shuffle.
    """
    event_time = F.col(order[0]) if since is None else F.greatest(order[0], since)
    return _join_nearest(probes, events, key, at, order, event_time, backward=True)


def join_next(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    at: str,
    order: Sequence[str],
) -> DataFrame:
    """Left-join each probe row to the earliest event with the same key at or after ``at``."""
    return _join_nearest(
        probes, events, key, at, order, F.col(order[0]), backward=False
    )


def _join_nearest(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    at: str,
    order: Sequence[str],
    event_time: Column,
    backward: bool,
) -> DataFrame:
    """Union both sides into one timeline per key and forward-fill or backfill the events.

    Each side is first deduplicated by key and timestamp, so neither duplicate events nor probes
    scheduled at the same time can skew a block. The probes are then joined back with a plain
    equi-join, where adaptive query execution splits skewed partitions.
    """
    payload_cols = [
        *order,
        *(name for name in events.columns if name not in (*key, *order)),
    ]
    agg_func, running_agg, probe_rank = (
        ("max", max_before, 1) if backward else ("min", min_after, -1)
    )
    deduped_events = events.groupBy(*key, event_time.alias(at)).agg(
        *named(_event=f"{agg_func}(struct({', '.join(payload_cols)}))", _rank="0")
    )
    deduped_probes = (
        probes.select(*key, at).distinct().select("*", *named(_rank=str(probe_rank)))
    )
    timeline = deduped_events.unionByName(deduped_probes, allowMissingColumns=True)
    matches = (
        prefix_scan_by_time(timeline, key, [at, "_rank"], _match=running_agg("_event"))
        .filter("_rank != 0")
        .select(*key, at, "_match.*")
    )
    return probes.join(matches, [*key, at], "left")
