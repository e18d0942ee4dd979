"""Tests for CLI commands, excluding execution of a live run."""

import pytest

from evenkeel.catalog import discover_queries
from evenkeel.cli import main
from tests.book import summary


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_live_run_requires_workspace(tmp_path):
    with pytest.raises(SystemExit, match="--out"):
        main(["run", "--data", str(tmp_path)])


def test_commands_print_results(book, tmp_path, workspace, capsys):
    book.sheet(1, {"0123E4": 2})
    book.quote("0091C0", 100)
    book.request(1, 1)
    book.page(1, figures=summary(0))
    book.capacity(1, "opening", nrcvb_buy_amt=0)
    data_args = ["--data", book.land(tmp_path)]
    out_args = ["--out", workspace.folder]
    files_args = ["--files", str(tmp_path / "files")]
    main(["export-sheets", *data_args, *files_args])
    for command, expected in [
        (["import-sheets", *files_args, *out_args], "0123E4"),
        (["query", "allocation_validate", *data_args, *out_args], "overweight"),
        (["query", "allocation_load", *data_args], "0123E4"),
        (["verify-cash", *data_args, *out_args], "all_zero"),
        (["stream", "prices", *data_args, *out_args], "0091C0"),
    ]:
        main(command)
        assert expected in capsys.readouterr().out
