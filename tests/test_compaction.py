"""Tests for trade log compaction: partition selection, deduplication, failure recovery and concurrent appends."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from evenkeel.cli import main
from evenkeel.ledger import gate, runs
from evenkeel.ledger.compaction import compact_log
from evenkeel.ledger.log import TradeLog
from evenkeel.ledger.trades import clean_trades
from evenkeel.sources import files
from evenkeel.sources.compaction import CompactingTable
from evenkeel.sources.tables import SnapshotTable
from tests.book import DAY, NOW
from tests.compare import collect_sorted

# With the latest row at NOW, the gate's lookback window starts at OPEN.
SINGLE, DOUBLED, LAST_CLOSED, OPEN, TODAY = (
    (NOW - days * DAY).date() for days in (9, 8, 7, 6, 0)
)


@pytest.fixture
def log(spark, book, workspace) -> TradeLog:
    """Build a log from two appends; the second duplicates the last three partitions and adds a column."""
    for days_ago, ticker in [
        (9, "A"),
        (8, "A"),
        (8, "A"),
        (7, "A"),
        (7, "B"),
        (6, "A"),
        (0, "A"),
    ]:
        book.trade(1, NOW - days_ago * DAY, ticker, weight=-0.0)
    df = book.frame(spark, "trade_log")
    log = TradeLog(workspace)
    log.table.append(df)
    log.table.append(
        df.filter(df.reg_date >= LAST_CLOSED).selectExpr(
            "*", "IF(ticker = 'B', 5, NULL) AS fee"
        )
    )
    return log


def list_partition_files(log: TradeLog, *days: date) -> set[Path]:
    return {
        file
        for day in days or "*"
        for file in Path(log.table.path).glob(f"reg_date={day}/*.parquet")
    }


def test_rewrites_only_closed_partitions_needing_compaction_and_is_idempotent(
    spark, log
):
    untouched_files = list_partition_files(log, SINGLE, OPEN, TODAY)
    assert collect_sorted(compact_log(log)) == [
        (SINGLE, True, 1, 1, 1, 1),
        (DOUBLED, True, 2, 1, 1, 1),
        (LAST_CLOSED, True, 4, 3, 2, 1),
        (OPEN, False, 2, 2, 2, 2),
        (TODAY, False, 2, 2, 2, 2),
    ]
    merged_df = (
        log.read()
        .filter(f"reg_date = '{LAST_CLOSED}'")
        .selectExpr("ticker", "fee", "string(weight)")
    )
    assert collect_sorted(merged_df) == [
        ("A", None, "-0.0"),
        ("B", None, "-0.0"),
        ("B", 5, "-0.0"),
    ]
    files_after = list_partition_files(log)
    assert (
        untouched_files <= files_after
        and spark.read.parquet(log.table.path).count() == 9
    )
    compact_log(log)
    assert list_partition_files(log) == files_after


def test_compaction_preserves_downstream_results(spark, book, log):
    def collect_downstream_results():
        log_df = log.read()
        gated_df = gate.flag_blocked_requests(book.frame(spark, "run_requests"), log_df)
        classified_df = runs.classify_runs(
            runs.summarise_runs(log_df.distinct()), log_df
        )
        return [
            collect_sorted(df) for df in (gated_df, classified_df, clean_trades(log_df))
        ]

    book.request(1, 1, NOW - 5 * DAY)
    results_before = collect_downstream_results()
    compact_log(log)
    assert collect_downstream_results() == results_before


def test_files_from_another_run_are_marked_superseded_but_not_deleted(
    spark, workspace, log
):
    files_before = list_partition_files(log)
    superseded_files = list_partition_files(log, DOUBLED, LAST_CLOSED)
    main(["compact-log", "--out", workspace.folder])
    superseded_df = SnapshotTable(
        spark, workspace.path("superseded_log_files"), "path STRING"
    ).read()
    assert files_before < list_partition_files(log) and collect_sorted(
        superseded_df
    ) == sorted((f"file:{file}",) for file in superseded_files)
    # Corrupt the superseded files so that any attempt to read them fails.
    for file in superseded_files:
        file.write_text("not Parquet")
    assert len(log.read().collect()) == 9


@pytest.mark.parametrize(
    ("owner", "step", "rows"),
    [
        (files, "move_file", 11),
        (SnapshotTable, "replace", 11),
        (files, "remove_file", 9),
    ],
)
def test_failure_at_any_step_neither_loses_nor_duplicates_rows(
    workspace, log, monkeypatch, owner, step, rows
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, raise_interrupted)
        compact_log(log)
    report_df = compact_log(TradeLog(workspace))
    assert collect_sorted(report_df.groupBy().sum("rows_before", "rows_after")) == [
        (rows, 9)
    ]


def test_concurrent_append_is_preserved_and_compacted_on_next_run(
    spark, workspace, log, monkeypatch
):
    late_df = spark.createDataFrame(
        [(2, LAST_CLOSED)], "account_id BIGINT, reg_date DATE"
    )
    original_merge = CompactingTable._merge

    def append_then_merge(*args):
        TradeLog(workspace).table.append(late_df)
        return original_merge(*args)

    with monkeypatch.context() as patch:
        patch.setattr(CompactingTable, "_merge", append_then_merge)
        assert (LAST_CLOSED, True, 4, 4, 2, 2) in collect_sorted(compact_log(log))
    assert (LAST_CLOSED, True, 4, 4, 2, 1) in collect_sorted(compact_log(log))


def test_large_single_account_partition_is_split_into_multiple_files(spark, workspace):
    log = TradeLog(workspace)
    log.table = replace(log.table, file_bytes=40_000)
    time_exprs = [f"TIMESTAMP '{NOW}' AS update_dt", f"DATE '{SINGLE}' AS reg_date"]
    df = spark.range(4000).selectExpr(
        "1L AS account_id", "md5(string(id)) AS run_id", *time_exprs
    )
    for _ in range(2):
        log.table.append(df)
    stats = compact_log(log).first()
    assert (stats.rows_before, stats.rows_after) == (
        8000,
        4000,
    ) and stats.files_after > 2


def test_each_task_sorts_at_most_one_output_file(spark, workspace):
    log = TradeLog(workspace)
    time_exprs = [
        f"TIMESTAMP '{NOW}' AS update_dt",
        f"DATE '{SINGLE}' - int(id) AS reg_date",
    ]
    for _ in range(2):
        log.table.append(spark.range(30).selectExpr("1L AS account_id", *time_exprs))
    assert (
        collect_sorted(compact_log(log).drop("reg_date")) == [(True, 2, 1, 2, 1)] * 30
    )
    # Files written by the same task share a file name.
    assert len({file.name for file in list_partition_files(log)}) == 30


@pytest.mark.parametrize("appends", [1, 2])
def test_deduplication_bounds_rows_per_task_regardless_of_file_size(
    spark, workspace, monkeypatch, appends
):
    log = TradeLog(workspace)
    log.table.task_rows = 200
    time_exprs = [f"TIMESTAMP '{NOW}' AS update_dt", f"DATE '{SINGLE}' AS reg_date"]
    df = spark.range(4000, numPartitions=1).selectExpr(
        "1L AS account_id", "double(id % 3900) AS weight", *time_exprs
    )
    for _ in range(appends):
        log.table.append(df)
    partition_sizes = []
    original_group_by = type(df).groupBy

    def record_partition_sizes(method):
        def wrapper(input_df, *keys):
            partition_sizes.extend(
                row["count"]
                for row in original_group_by(input_df, F.spark_partition_id())
                .count()
                .collect()
            )
            return method(input_df, *keys)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("groupBy", "dropDuplicates"):
            patch.setattr(
                type(df), name, record_partition_sizes(getattr(type(df), name))
            )
        log.table.compact(F.lit(True))
    assert max(partition_sizes) < 1.5 * log.table.task_rows
    assert collect_sorted(log.read().select("weight")) == [
        (float(weight),) for weight in range(3900)
    ]
    assert collect_sorted(log.table.sizes()) == [(SINGLE, 3900, 1)]


def test_deduplicates_signed_zeros_nans_and_nulls(spark, workspace):
    log = TradeLog(workspace)
    log.table.task_rows = 10
    time_exprs = [f"TIMESTAMP '{NOW}' AS update_dt", f"DATE '{SINGLE}' AS reg_date"]
    weight_expr = "explode(array(0D, double('-0.0'), double('NaN'), double('NaN'), NULL, NULL)) AS weight"
    log.table.append(
        spark.range(20, numPartitions=1).selectExpr(
            "id AS account_id", weight_expr, *time_exprs
        )
    )
    assert collect_sorted(compact_log(log)) == [(SINGLE, True, 120, 60, 1, 1)]


def test_merge_uses_small_input_splits_and_restores_session_config(
    spark, log, monkeypatch
):
    config_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []
    original_merge = CompactingTable._merge

    def record_config_then_merge(*args):
        observed_values.append(spark.conf.get(config_key))
        return original_merge(*args)

    monkeypatch.setattr(CompactingTable, "_merge", record_config_then_merge)
    compact_log(log)
    assert observed_values == ["16m"] and spark.conf.get(config_key, None) is None


def test_compacting_empty_log_is_a_noop(spark, book, workspace):
    log = TradeLog(workspace)
    assert collect_sorted(compact_log(log)) == []
    log.table.append(book.frame(spark, "trade_log"))
    assert (
        collect_sorted(compact_log(log))
        == collect_sorted(log.table.superseded_files())
        == []
    )
