"""Test the generic operators against brute-force implementations, using random rows with a hot key."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from evenkeel.operators import scan
from evenkeel.operators.asof import asof_join, join_next
from evenkeel.operators.columns import evaluate_once, require_columns
from evenkeel.operators.links import traverse_links
from evenkeel.operators.periods import split_into_periods
from evenkeel.operators.pick import earliest_per_key, latest
from evenkeel.operators.reuse import broadcast_if_small, checkpoint_partitioned
from evenkeel.session import apply_defaults
from tests.book import NOW
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    count_shuffles,
)


def generate_timestamped_rows(seed: int, count: int) -> list[tuple]:
    """Return (key, timestamp, id, value) tuples with many duplicate timestamps and some null values."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([0, rng.randrange(30)]),
            NOW + timedelta(minutes=20 * rng.randrange(-50, 50)),
            row_id,
            rng.choice([None, rng.randrange(100), rng.randrange(100)]),
        )
        for row_id in range(count)
    ]


def test_prefix_scan_matches_window_aggregates(spark):
    rows = generate_timestamped_rows(1, 400)

    def aggregate(agg_func, window_rows):
        values = [value for *_, value in window_rows if value is not None]
        return agg_func(values) if values else None

    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        preceding = [o for o in group if o[:3] < row[:3]]
        following = [o for o in group if o[:3] > row[:3]]
        running_aggs = (
            aggregate(max, preceding),
            aggregate(sum, preceding),
            aggregate(min, following),
        )
        expected.append(
            (
                *row,
                *running_aggs,
                aggregate(min, group),
                aggregate(max, group),
                aggregate(sum, group),
            )
        )
    result_df = scan.prefix_scan_by_time(
        spark.createDataFrame(rows, "key INT, at TIMESTAMP, id INT, value BIGINT"),
        ["key"],
        ["at", "id"],
        a=scan.max_before("value"),
        b=scan.sum_before("value"),
        c=scan.min_after("value"),
        d=scan.min_overall("value"),
        e=scan.max_overall("value"),
        f=scan.sum_overall("value"),
    )
    assert_same_rows(result_df.collect(), expected)


def test_prefix_scan_splits_hot_key_across_partitions(spark):
    df = spark.range(200_000).selectExpr("1 AS key", "timestamp_seconds(id * 10) AS at")
    numbered_df = scan.prefix_scan_by_time(
        df, ["key"], ["at"], earlier=scan.sum_before("1")
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("earlier"))
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) < 200_000 / 3
    assert max(preceding_count for *_, preceding_count in partition_stats) == 199_999


def test_totals_with_and_without_grouping_key(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 4), (None, 8)], "key STRING, n INT"
    )
    assert collect_sorted(
        scan.with_totals(df, ["key"], ["n"], total="n"), "n", "total"
    ) == [
        (1, 3),
        (2, 3),
        (4, 12),
        (8, 12),
    ]
    assert (
        collect_sorted(scan.with_totals(df, [], ["n"], total="n"), "total")
        == [(15,)] * 4
    )


@pytest.mark.parametrize("direction", ["latest", "latest since", "next"])
def test_asof_joins_match_brute_force_search(spark, direction):
    events = generate_timestamped_rows(2, 300)
    probes = [row[:3] for row in generate_timestamped_rows(3, 400) if row[1] >= NOW] + [
        (None, NOW, -1),
        (99, NOW, -2),
    ]
    join_args = (
        spark.createDataFrame(probes, "key INT, asked_at TIMESTAMP, probe INT"),
        spark.createDataFrame(
            events + events[:50], "key INT, at TIMESTAMP, id INT, value INT"
        ),
        ["key"],
        "asked_at",
        ["at", "id"],
    )
    expected = []
    for key, probe_time, probe_id in probes:
        key_events = sorted(event[1:] for event in events if event[0] == key)
        if direction == "next":
            matches = [event for event in key_events if event[0] >= probe_time][:1]
        else:
            matches = [event for event in key_events if event[0] <= probe_time][-1:]
        expected.append(
            (key, probe_time, probe_id, *(matches[0] if matches else [None] * 3))
        )
    since = F.lit(NOW) if direction == "latest since" else None
    joined_df = (
        join_next(*join_args)
        if direction == "next"
        else asof_join(*join_args, since=since)
    )
    assert_same_rows(
        joined_df.select("key", "asked_at", "probe", "at", "id", "value").collect(),
        expected,
    )


def test_asof_join_splits_probes_with_same_timestamp_across_partitions(spark):
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    probes_df = session.range(0, 200_000, 1, 8).selectExpr(
        "id DIV 199999 AS key", "timestamp_seconds(key) AS at", "id"
    )
    events_df = session.range(50).selectExpr(
        "id AS key", "timestamp_seconds(-id) AS since"
    )
    joined_df = asof_join(probes_df, events_df, ["key"], "at", ["since"])
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("since"), F.max("id"))
        .collect()
    )
    assert sum(size for _, size, _ in partition_stats) == 200_000
    assert max(size for _, size, _ in partition_stats) < 200_000 / 3


@pytest.mark.parametrize("small_group", [256, 5], ids=["in one row", "by doubling"])
def test_traverse_links_handles_cycles_and_dangling_links(spark, small_group):
    rng = random.Random(4)
    groups = {
        group: {
            node: rng.choice([None, 99, *range(size), *[node + 1] * 3 * size])
            for node in range(size)
        }
        for group, size in enumerate([1, 1, 2, 3, 5, 6, 8, 9, 16, 17] * 4)
    }
    groups[-1] = {node: (node + 1) % 32 for node in range(32)}
    groups[-2] = {1: 2, 2: 1}
    expected = []
    for group, links in groups.items():
        node, path = 0, []
        while node in links and node not in path:
            path.append(node)
            node = links[node]
        expected += [(group, node, step) for step, node in enumerate(path)]
    nodes_df = spark.createDataFrame(
        [
            (group, node, link, node == 0)
            for group, links in groups.items()
            for node, link in links.items()
        ],
        "list INT, node INT, next_node INT, is_start BOOLEAN",
    )
    assert_same_rows(
        collect_sorted(
            traverse_links(nodes_df, "list", small_group), "list", "node", "step"
        ),
        expected,
    )


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, "old"), (1, 2, 1, "tie"), (1, 2, 2, None)],
        "k INT, a INT, b INT, v STRING",
    )
    assert collect_sorted(latest(df, ["k"], ["a", "b"])) == [(1, 2, 2, None)]
    assert collect_sorted(earliest_per_key(df, ["k"], ["a", "b"])) == [(1, 1, 1, "old")]


def test_periods_contain_each_row_exactly_once(spark):
    df = spark.createDataFrame(
        generate_timestamped_rows(5, 50), "key INT, at TIMESTAMP, id INT, value INT"
    )
    periods = split_into_periods(df, "at", 4)
    assert len(periods) == 4
    assert sorted(
        row.id for period_df in periods for row in period_df.collect()
    ) == list(range(50))
    assert split_into_periods(df.filter("false"), "at", 4) == []


def test_broadcasts_only_within_row_limit(spark):
    for max_rows, join_strategy in [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]:
        assert join_strategy in get_physical_plan(
            spark.range(99).join(broadcast_if_small(spark.range(10), max_rows), "id")
        )


def test_partitioned_checkpoint_joins_without_shuffle(no_broadcasts):
    counts_df = (
        no_broadcasts.range(9)
        .selectExpr("nullif(id % 3, 0) AS key")
        .groupBy("key")
        .count()
    )
    joined_df = checkpoint_partitioned(counts_df).join(
        no_broadcasts.range(2).selectExpr("id AS key", "id"), "key", "left"
    )
    assert count_shuffles(joined_df, "count") == 0
    assert collect_sorted(joined_df) == [(None, 3, None), (1, 3, 1), (2, 3, None)]
    assert no_broadcasts.conf.get("spark.sql.adaptive.enabled") == "true"


def test_expensive_expression_is_not_inlined_into_filters(spark):
    df = evaluate_once(spark.range(5), digest="sha2(string(id), 256)").filter(
        "digest > '1' AND digest < 'a'"
    )
    assert get_physical_plan(df).count("sha2(") == 1


def test_require_columns_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="the input lacks required columns: a, b"):
        require_columns(spark.range(1), ["a", "id", "b"], "the input")
