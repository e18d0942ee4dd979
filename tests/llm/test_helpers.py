"""Test the ranking, sampling, segment and connected-component helpers against brute-force results."""

import itertools
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenkeel.llm.arrays import count_below
from evenkeel.llm.components import connected_components
from evenkeel.llm.documents import bounded_sample
from evenkeel.llm.ranks import with_running_totals
from evenkeel.llm.segments import find_best_segment, find_maximal_segments
from tests.compare import collect_sorted


def test_running_totals_match_sequential_sum_with_skew_and_ties(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot"] * 6 + ["cold", None]),
            rng.randrange(40) / 40,
            rng.randrange(4),
        )
        for n in range(600)
    ]
    totals, prefix_sums = defaultdict(int), {}
    for row_id, group, _, amount in sorted(rows, key=lambda row: (row[2], row[0])):
        prefix_sums[row_id] = totals[group]
        totals[group] += amount
    df = spark.createDataFrame(rows, "n long, team string, at double, amount long")
    totals_df = with_running_totals(df, ["team"], "at", ["n"], "amount")
    assert collect_sorted(totals_df, "n", "before", "total") == [
        (n, prefix_sums[n], totals[group]) for n, group, *_ in rows
    ]


def test_binary_search_counts_smaller_items(spark):
    cases = [
        (sorted([n // 2 for n in range(size)]), value)
        for size in range(18)
        for value in range(-1, 10)
    ]
    cases_df = spark.createDataFrame(cases, "items array<long>, value long")
    counts_df = cases_df.select("*", count_below(F.col("items"), F.col("value")))
    assert all(
        count == sum(item < value for item in items)
        for items, value, count in counts_df.collect()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted(bounded_sample(spark.range(0, 5000, 1, partitions), "id", 100))
        for partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(spark.range(100), "id", 100).count() == 100


@pytest.mark.parametrize("named", [0, 2500])
def test_null_keys_are_sampled_proportionally(spark, named):
    df = spark.range(5000).selectExpr(
        f"if(id < {named}, id, NULL) AS key", "string(id) AS text"
    )
    sample = bounded_sample(df, "key", 200).collect()
    assert len(sample) == 200
    assert sum(row.key is not None for row in sample) == pytest.approx(
        200 * named / 5000, abs=25
    )


def test_connected_components_of_random_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(-30, 30), 60)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
        (path[1], path[0]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_sorted(components_df) == [
        *((n, -30) for n in range(-29, 30)),
        *((n, 100) for n in [*range(101, 400), 500]),
    ]


def reference_segments(scores, start, stop):
    spans = [
        (sum(scores[a:b]), a - b, -a)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    if not spans or max(spans)[0] <= 0:
        return []
    score, neg_length, neg_start = max(spans)
    a, b = -neg_start, -neg_start - neg_length
    return [
        *reference_segments(scores, start, a),
        (a, b, score),
        *reference_segments(scores, b, stop),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_segment_scans_match_reference(scores):
    expected = reference_segments(scores, 0, len(scores))
    assert find_maximal_segments(scores) == expected
    assert find_best_segment(scores) == max(
        expected, key=lambda segment: segment[2], default=(0, 0, 0)
    )


@pytest.mark.parametrize("step", [(1, -2), (2, -1)], ids=["falling", "rising"])
def test_segment_scan_takes_linear_time_on_alternating_scores(step):
    assert len(find_maximal_segments(step * 100_000)) == (
        100_000 if sum(step) < 0 else 1
    )
