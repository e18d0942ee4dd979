"""Tests that shards are balanced in size and stratified by source."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from evenkeel.llm.sharding import assign_shards, write_shards
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_partial_duplicates,
    make_edge_case_documents,
)

SOURCE_SIZES = {"hot": 1000, "warm": 301, None: 50, "rare": 3}
ROWS = [
    (7 * n, None, source) for n, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def assert_balanced_and_contiguous(sharded_rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(sharded_rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_each_shard_and_its_first_half_preserve_source_proportions(spark):
    sharded_rows = assign_shards(documents(spark, ROWS), 7).collect()
    assert_balanced_and_contiguous(sharded_rows, 7)
    for shard in range(7):
        shard_sources = [
            row.source
            for row in sorted(sharded_rows, key=lambda row: row.slot)
            if row.shard == shard
        ]
        for sample in (shard_sources, shard_sources[: len(shard_sources) // 2]):
            assert all(
                abs(sample.count(source) - size * len(sample) / len(ROWS)) < 3
                for source, size in SOURCE_SIZES.items()
            )


def test_assignment_depends_on_seed_not_partitioning(spark):
    def collect_assignments(session, num_partitions, seed):
        return collect_sorted(
            assign_shards(documents(session, ROWS, num_partitions), 5, seed)
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        collect_assignments(spark, 1, seed=0)
        == collect_assignments(other_session, 6, seed=0)
        != collect_assignments(spark, 1, seed=1)
    )


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [(n, None, "big" if n >= 200 else f"site {n}") for n in range(2000)]
    shard_counts = Counter(
        row.shard
        for row in assign_shards(documents(spark, rows), 4)
        .filter("source != 'big'")
        .collect()
    )
    assert len(shard_counts) == 4 and min(shard_counts.values()) > 25


def test_null_id_assignment_depends_on_seed_not_partitioning(spark):
    def collect_assignments(num_partitions, seed):
        null_id_df = documents(
            spark, [(None, f"text {n}", "web") for n in range(100)], num_partitions
        )
        return collect_sorted(assign_shards(null_id_df, 4, seed))

    assert (
        collect_assignments(1, seed=0)
        == collect_assignments(5, seed=0)
        != collect_assignments(1, seed=1)
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs, 24)
    assert_balanced_and_contiguous(sharded_df.collect(), 24)
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(
        docs.drop("shard", "slot")
    )
    assert assign_shards(documents(spark, []), 24).collect() == []


def test_writes_all_rows_in_slot_order(spark, tmp_path):
    write_shards(make_edge_case_documents(spark), str(tmp_path / "shards"), 2)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(
        map(tuple, written_df.select("doc_id", "text", "source").collect())
    ) == Counter(EDGE_CASE_ROWS)
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_write_preserves_rows_with_duplicate_id_and_text(spark, tmp_path):
    write_shards(make_partial_duplicates(spark), str(tmp_path / "shards"), 2)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "source", "origin.crawl") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 2),
    ]
