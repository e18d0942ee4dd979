"""Tests for parsing, validating, storing and exporting target allocation sheets."""

import csv
from pathlib import Path

import pytest

from evenkeel.allocations.csv_files import (
    export_sheets,
    import_sheet_files,
    read_sheet_files,
)
from evenkeel.allocations.sheets import (
    parse_sheets,
    sheet_lines,
    summarize_sheet_validation,
)
from evenkeel.allocations.store import TargetHistory, TargetStore
from evenkeel.cli import main
from tests.book import DAY, NOW
from tests.compare import collect_sorted

HEADER = ["ticker", "weight"]


def test_resolves_cells_by_header_and_preserves_raw_text(spark, book):
    header = ["weight", "stock_nm", "ticker", "weight"]
    book.sheet(1, [header, [" .5", " Fund ", "0091C0", "9"], ["12%", None], None])
    lines_df = sheet_lines(parse_sheets(book.frame(spark, "allocation_sheets")))
    assert collect_sorted(
        lines_df, "line_no", "ticker", "weight_text", "weight", "stock_nm", "category_1"
    ) == [
        (1, "0091C0", " .5", 0.5, " Fund ", None),
        (2, "", "12%", None, "", None),
        (3, "", "", None, "", None),
    ]


def test_validation_reports_first_failed_check_per_sheet(spark, book):
    cases = [
        ([], ("missing_column", 0, 0, "")),
        ([None, ["A", "1"]], ("missing_column", 1, 0, "")),
        ([["Ticker", "weight"], ["A", "1"]], ("missing_column", 1, 1, "")),
        ([HEADER], ("empty", 0, 0, "")),
        ([HEADER, ["", ""], ["A", "0.5"]], ("bad_weight", 2, 0.5, "")),
        ([HEADER, ["", "-1"], ["", "0"]], ("blank_ticker", 2, -1, "")),
        (
            [HEADER, *([ticker, "1"] for ticker in "BABAaB")],
            ("duplicate_ticker", 6, 6, "A,B"),
        ),
        ([HEADER, ["A", "-0.5"], ["B", "2"]], ("negative_weight", 2, 1.5, "")),
        ([HEADER, ["A", "1.000000002"]], ("overweight", 1, 1, "")),
        ([HEADER, ["A", "1.0000000005"], ["A ", "0"]], ("ok", 2, 1, "")),
    ]
    expected = [
        (book.sheet(1, cells), 1, *validation_result)
        for cells, validation_result in cases
    ]
    assert (
        collect_sorted(
            summarize_sheet_validation(
                parse_sheets(book.frame(spark, "allocation_sheets"))
            )
        )
        == expected
    )


@pytest.fixture
def saves(spark, book):
    """Return one account's sheets as one DataFrame per save date. The last sheet is invalid."""
    book.sheet(1, {"A": 0.25, "B": 0.5}, NOW)
    book.sheet(1, {"Z": 1}, NOW + DAY)
    book.sheet(1, {"A": ".250", "C": 0.5}, NOW + DAY)
    book.sheet(1, {"A": 0.3, "B": 0.2, "C": 0.5}, NOW + 2 * DAY)
    book.sheet(1, {"A": 2}, NOW + 3 * DAY)
    sheets_df = book.frame(spark, "allocation_sheets")
    return [sheets_df.filter(sheets_df.saved_at == NOW + day * DAY) for day in range(4)]


def test_invalid_or_late_arriving_sheets_do_not_overwrite_targets(
    spark, saves, workspace
):
    store = TargetStore(workspace)
    for day in (0, 1, 3, 0, 3):
        store.merge(saves[day])
    assert collect_sorted(store.read(), "ticker", "weight") == [("A", 0.25), ("C", 0.5)]
    assert collect_sorted(
        spark.read.parquet(workspace.path("quarantine", "sheets")), "verdict"
    ) == [("overweight",)]


def test_late_arriving_sheet_corrects_stored_history(saves, workspace):
    history = TargetHistory(workspace)
    history.merge(saves[0].union(saves[2]).union(saves[3]))
    assert ("C", NOW + 2 * DAY) in collect_sorted(
        history.read(), "ticker", "valid_from"
    )
    history.merge(saves[1].union(saves[2]))
    assert collect_sorted(history.read().drop("account_id")) == [
        ("A", NOW, NOW + 2 * DAY, 0.25, "changed"),
        ("A", NOW + 2 * DAY, None, 0.3, None),
        ("B", NOW, NOW + DAY, 0.5, "removed"),
        ("B", NOW + 2 * DAY, None, 0.2, None),
        ("C", NOW + DAY, None, 0.5, None),
    ]


def test_sheets_round_trip_through_csv(spark, book, workspace):
    memo = ' "quoted", back\\slash\\\r\nsecond line\n😀 '
    extra_columns = [f"note,\n{n}" for n in range(40)]
    book.sheet(1, {"OLD": 1}, NOW - DAY)
    book.sheet(
        1,
        [
            ["memo", "weight", "ticker", "memo"],
            [memo, "2.5e-01", "0123E4", "x"],
            ["#"],
            [],
        ],
        NOW,
    )
    book.sheet(
        2,
        [
            [*extra_columns, None, "line_no", "ticker", "weight", "stock_nm"],
            [*extra_columns, "", "9", "007", "12%", "null"],
        ],
    )
    book.sheet(3, [["ticker"], ["skipped"]])
    book.sheet(4, [HEADER])
    for account_id in range(5, 12):
        book.sheet(account_id, {"A": 1})
    export_dir = workspace.path("files")
    export_sheets(book.frame(spark, "allocation_sheets"), export_dir, lines_per_file=2)
    files = list(Path(export_dir).rglob("part-*"))
    assert len(files) > 3 and all(
        file.read_bytes().startswith(b'"account_id","line_no",') for file in files
    )
    assert collect_sorted(import_sheet_files(export_dir, workspace)) == [
        (1, 1, "0123E4", 0.25, "", memo),
        (1, 2, "", None, "", "#"),
        (1, 3, "", None, "", ""),
        (2, 1, "007", None, "null", ""),
        *((account_id, 1, "A", 1, "", "") for account_id in range(5, 12)),
    ]
    quarantined_df = spark.read.parquet(workspace.path("quarantine", "sheet_lines"))
    assert collect_sorted(quarantined_df, "account_id", "line_no", "weight_text") == [
        (1, 2, ""),
        (1, 3, ""),
        (2, 1, "12%"),
    ]


def test_reads_external_csv_with_bom_and_crlf(spark, tmp_path):
    with open(tmp_path / "sheet.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [["account_id", "line_no", "weight", "ticker"], [7, 1, 0.5, "005930"]]
        )
    lines_df = read_sheet_files(spark, str(tmp_path), line_end="\r\n")
    assert collect_sorted(lines_df, "account_id", "ticker", "weight") == [
        (7, "005930", 0.5)
    ]


def test_import_accepts_any_column_order_and_line_ending(spark, tmp_path, workspace):
    files = {
        "reordered.csv": "ticker,weight,account_id,line_no\n005930,0.5,1,1\n",
        "swapped.csv": "account_id,ticker,line_no,weight\n2,005930,3,0.25\nx,A,1,1\n",
        "windows.csv": '"account_id","line_no","ticker","weight"\r\n3,1,"A",0.75\r\n3,2,"B",0.125\r\n',
        "headless.csv": "4,1,A,1\n",
    }
    (tmp_path / "files").mkdir()
    for name, content in files.items():
        (tmp_path / "files" / name).write_bytes(content.encode())
    path_args = [
        "--files",
        str(tmp_path / "files"),
        "--out",
        workspace.folder,
        "--save",
        str(tmp_path / "lines"),
    ]
    main(["import-sheets", *path_args])
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "lines")),
        "account_id",
        "line_no",
        "ticker",
        "weight",
    ) == [
        (None, 1, "A", 1),
        (1, 1, "005930", 0.5),
        (2, 3, "005930", 0.25),
        (3, 1, "A", 0.75),
        (3, 2, "B", 0.125),
    ]
    (quarantined_file,) = spark.read.parquet(
        workspace.path("quarantine", "sheet_files")
    ).collect()
    assert (
        quarantined_file.file.endswith("headless.csv")
        and quarantined_file.missing == "account_id,line_no,ticker,weight"
    )
    assert collect_sorted(
        spark.read.parquet(workspace.path("quarantine", "sheet_lines"))
    ) == [(None, 1, "A", "1")]
