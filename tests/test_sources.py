"""Test table storage under repeated and failed writes, and the storage locations that jobs use."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest

from evenkeel.operators.ranges import MAX_RANGES, build_range_filter
from evenkeel.session import apply_defaults, get_shared_dir
from evenkeel.sources import tables
from evenkeel.sources.files import CSV
from evenkeel.sources.landing import Landing
from evenkeel.sources.tables import AppendTable, KeyedTable, SnapshotTable
from evenkeel.sources.workspace import Workspace
from tests.compare import collect_sorted, count_scanned_rows

SCHEMA = "owner INT, edition INT, item STRING"
MONDAY = date(2025, 7, 7)
TUESDAY = date(2025, 7, 8)


def create_failing_df(spark):
    """Return a DataFrame whose write fails in one task after other tasks have written their output."""
    return spark.range(0, 8, 1, 8).selectExpr(
        "1 AS owner",
        "99 AS edition",
        "IF(id = 7, raise_error('disk full'), 'half') AS item",
    )


def test_keyed_table_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "t"),
        SCHEMA,
        key=["owner"],
        newest=["edition"],
        deleted="item IS NULL",
        compact_after=2,
    )
    assert collect_sorted(table.read()) == []
    initial_batch = [(1, 1, "a"), (1, 1, "b"), (2, 1, "c"), (3, 1, "d")]
    for batch in [
        initial_batch,
        initial_batch,
        [(1, 2, "e"), (2, 2, None)],
        [(4, 1, "f")],
        [],
        initial_batch,
    ]:
        table.merge(spark.createDataFrame(batch, SCHEMA))
    assert collect_sorted(table.read()) == [(1, 2, "e"), (3, 1, "d"), (4, 1, "f")]
    assert len(table.live_folders()) <= 2
    keys_df = spark.createDataFrame([(1,), (4,)], "owner INT")
    assert collect_sorted(table.read_matching(keys_df, "owner")) == [
        (1, 2, "e"),
        (4, 1, "f"),
    ]


def test_equal_sized_merges_limit_write_amplification_and_expire_old_versions(
    spark, tmp_path
):
    def create_batch(start: int, stop: int):
        return spark.range(start, stop, 1, 1).selectExpr(
            "int(id) AS owner", "1 AS edition", "md5(string(id)) AS item"
        )

    KeyedTable(spark, str(tmp_path), SCHEMA, key=["owner"]).merge(
        create_batch(0, 50_000)
    )
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        key=["owner"],
        deleted="item IS NULL",
        compact_after=6,
        keep_superseded=3,
    )
    table.merge(spark.createDataFrame([(7, 1, None)], SCHEMA))
    rows_written = {}
    for start in range(50_000, 54_000, 100):
        table.merge(create_batch(start, start + 100))
        rows_written |= {
            folder: ds.dataset(folder).count_rows() for folder in table.live_folders()
        }
    assert table.read().count() == 54_000 - 1
    assert sum(rows_written.values()) - 50_000 < 4 * 4_000
    assert len(table.live_folders()) <= 6 and len(table.superseded_folders()) == 3


def test_versions_from_other_runs_are_listed_but_never_deleted(spark, tmp_path):
    df = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(df)
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, keep_superseded=0)
    previous_run_folders = table.live_folders()
    for _ in range(3):
        table.replace(df)
    assert table.superseded_folders() == previous_run_folders


def test_range_filter_prunes_scan_for_batch_with_late_rows(spark, tmp_path):
    def create_events(ids_df):
        return ids_df.selectExpr(
            "id", "timestamp_seconds(id) AS at", "DATE '2025-07-07' AS day"
        )

    history_df = create_events(spark.range(40_000))
    table = AppendTable(
        spark,
        str(tmp_path),
        history_df.schema,
        partition_by="day",
        sorted_by="at",
        key=["id"],
    )
    history_df.repartitionByRange(40, "id").write.partitionBy("day").mode(
        "append"
    ).parquet(table.path)
    batch_df = create_events(
        spark.range(40_000, 41_000)
        .union(spark.range(500, 501))
        .union(spark.range(-1, 0))
    )
    assert (
        count_scanned_rows(table.read().filter(build_range_filter(batch_df, "at")))
        <= 1_500
    )
    table.append_new(batch_df)
    assert table.read().count() == 41_001


def test_range_filter_covers_all_rows_when_clusters_exceed_max_ranges(spark):
    ids = [*(n**3 for n in range(-MAX_RANGES, MAX_RANGES)), -(2**63), 2**63 - 1]
    ids_df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    for df in (ids_df, ids_df.filter("id BETWEEN -1e9 AND 1e9"), ids_df.limit(0)):
        assert df.filter(build_range_filter(df, "id")).count() == df.count()


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, key=["owner"])
    table.merge(spark.createDataFrame([(1, 1, "kept")], SCHEMA))
    with pytest.raises(Exception, match="disk full"):
        table.merge(create_failing_df(spark))
    assert collect_sorted(table.read()) == [(1, 1, "kept")]
    table.merge(spark.createDataFrame([(1, 0, "last merge wins")], SCHEMA))
    assert collect_sorted(table.read()) == [(1, 0, "last merge wins")]


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"), SCHEMA, partition_by="edition")
    for edition in (1, 2):
        table.replace(spark.createDataFrame([(1, edition, "a")], SCHEMA))
    assert collect_sorted(table.read()) == [(1, 2, "a")]
    (Path(table.live_folders()[0]) / "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == [(1, 1, "a")]


def test_csv_round_trip_preserves_header_and_special_characters(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "t"), "cell STRING, other STRING", CSV, key=["cell"]
    )
    table.merge(spark.createDataFrame([], table.schema))
    assert [path.read_text() for path in tmp_path.rglob("part-*.csv")] == [
        '"cell","other"\n'
    ]
    rows = sorted(
        (text, text)
        for text in [
            "0123E4",
            " a, b ",
            'q"\\',
            "\\",
            "two\nlines",
            "cr\r\nlf\r",
            "#😀",
        ]
    )
    table.merge(spark.createDataFrame(rows, table.schema))
    assert collect_sorted(table.read()) == rows


@pytest.mark.parametrize("broadcast_rows", [100, 0], ids=["small batch", "large batch"])
def test_append_new_is_idempotent(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    table = AppendTable(
        spark,
        str(tmp_path / "t"),
        "item STRING, day DATE, size DOUBLE",
        partition_by="day",
    )
    rows = [(None, MONDAY, float("nan")), ("a", MONDAY, 0.0), ("a", TUESDAY, None)]
    for batch in (rows[:1], rows, rows, [("a", MONDAY, -0.0)]):
        table.append_new(spark.createDataFrame(batch, table.schema))
    assert collect_sorted(table.read(), "item", "day") == [row[:2] for row in rows]


def test_schema_evolution_does_not_rewrite_existing_files(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path / "t"), "day DATE, a INT, b STRING", partition_by="day"
    )
    table.append(spark.createDataFrame([(MONDAY, 1)], "day DATE, a INT"))
    old_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    table.append(
        spark.createDataFrame(
            [(MONDAY, "x", 0.5)], "day DATE, b STRING, undeclared DOUBLE"
        )
    )
    assert collect_sorted(table.read()) == [
        (MONDAY, None, "x", 0.5),
        (MONDAY, 1, None, None),
    ]
    assert all(path.read_bytes() == content for path, content in old_files.items())


def test_only_trade_log_is_optional(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    assert landing["trade_log"].isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landing["run_requests"]


def test_landing_path_may_contain_spaces(spark, book, tmp_path):
    book.sheet(1, {"A": 1})
    assert (
        Landing(spark, book.land(tmp_path / "my data"))["allocation_sheets"].count()
        == 1
    )


def test_new_workspaces_get_unique_paths_under_shared_dir(spark):
    folders = {Workspace(spark).folder for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith(get_shared_dir(spark)) for folder in folders
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    apply_defaults(session)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    assert (
        session.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    )
