"""CSV import and export for allocation sheets.

Each file has its own header, with columns in any order. Spark's CSV source applies a single
header to all files, so records are read as arrays of strings and then joined to the header of
their source file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.allocations.sheets import BODY, HAS_REQUIRED_COLUMNS, HEADER
from evenkeel.functions import named
from evenkeel.functions.numbers import decimal_text
from evenkeel.operators.pick import earliest_per_key, latest
from evenkeel.operators.reuse import checkpoint
from evenkeel.operators.scan import with_totals
from evenkeel.sources.files import CSV
from evenkeel.sources.workspace import Workspace

REQUIRED_COLUMNS = ("account_id", "line_no", "ticker", "weight")
# Multiline CSV files are not splittable, so file size bounds the work per task.
LINES_PER_FILE = 1_000_000
_INITIAL_SCHEMA_WIDTH = 16


def _format_csv_line(cells_expr: str) -> str:
    quoted_cell = """concat('"', replace(coalesce(cell, ''), '"', '""'), '"')"""
    return f"array_join(transform({cells_expr}, cell -> {quoted_cell}), ',')"


def export_sheets(
    sheets: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write each account's latest sheet to a new folder, skipping those without a ticker or weight column.

    Sheets with the same header share files, with ``account_id`` and ``line_no`` before the sheet columns.
    For duplicate column names, the leftmost is kept. Carriage returns in column names are replaced with
    spaces, since readers would detect them as the file's line separator.
    """
    latest_sheets = (
        latest(sheets, ["account_id"], ["saved_at", "sheet_id"])
        .filter(HAS_REQUIRED_COLUMNS)
        .select(
            "account_id",
            *named(
                header=rf"transform({HEADER}, name -> replace(coalesce(name, ''), '\r', ' '))",
                names="array_distinct(header)",
                positions="transform(names, name -> int(array_position(header, name)) - 1)",
                body=BODY,
            ),
        )
    )
    bucketed_sheets = with_totals(
        latest_sheets, ["names"], ["account_id"], layout_lines="size(body)"
    ).select(
        "*",
        *named(
            file=f"concat(sha2(to_json(names), 224), '-', "
            f"pmod(xxhash64(account_id), layout_lines DIV {lines_per_file} + 1))"
        ),
    )
    bucketed_sheets = checkpoint(bucketed_sheets)
    headers = bucketed_sheets.select(
        "file",
        *named(
            is_line="false",
            value=_format_csv_line("concat(array('account_id', 'line_no'), names)"),
        ),
    ).distinct()
    cells_expr = "concat(array(string(account_id), string(i + 1)), transform(positions, p -> get(line, p)))"
    lines = bucketed_sheets.selectExpr("*", "posexplode(body) AS (i, line)").select(
        "file", *named(is_line="true", value=_format_csv_line(cells_expr))
    )
    (
        headers.union(lines)
        .repartition("file")
        .sortWithinPartitions("file", "is_line")
        .drop("is_line")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def read_sheet_files(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Return one row per data line of the CSV files under ``folder`` that have all ``REQUIRED_COLUMNS``.

    Columns are resolved by header name; missing cells and columns default to ''. ``weight`` is null if
    ``weight_text`` cannot be parsed. Unless ``line_end`` is given, the line separator is detected from
    each file's first line.
    """
    return _extract_sheet_lines(*_read_records_and_headers(spark, folder, line_end))


def import_sheet_files(folder: str, workspace: Workspace) -> DataFrame:
    """Read the CSV files under ``folder``, logging invalid headers and malformed lines to quarantine."""
    records, headers = _read_records_and_headers(workspace.spark, folder, None)
    workspace.quarantine(
        "sheet_files", headers.filter("missing != ''").select("file", "missing")
    )
    lines = checkpoint(_extract_sheet_lines(records, headers))
    malformed_lines = lines.filter(
        "weight IS NULL OR account_id IS NULL OR line_no IS NULL"
    )
    workspace.quarantine(
        "sheet_lines",
        malformed_lines.select("account_id", "line_no", "ticker", "weight_text"),
    )
    return lines.select("account_id", "line_no", "ticker", "weight", "stock_nm", "memo")


def _extract_sheet_lines(records: DataFrame, headers: DataFrame) -> DataFrame:
    def get_cell(name: str) -> str:
        return f"coalesce(get(cells, {name}_at), '')"

    column_names = (*REQUIRED_COLUMNS, "stock_nm", "memo")
    index_exprs = {
        f"{name}_at": f"int(array_position(header, '{name}')) - 1"
        for name in column_names
    }
    return (
        records.join(
            headers.filter("missing = ''").select(
                "file", "header", *named(**index_exprs)
            ),
            "file",
        )
        .filter("cells != header")
        .select(
            *named(
                account_id=f"try_cast({get_cell('account_id')} AS BIGINT)",
                line_no=f"try_cast({get_cell('line_no')} AS INT)",
                ticker=get_cell("ticker"),
                weight_text=get_cell("weight"),
                stock_nm=get_cell("stock_nm"),
                memo=get_cell("memo"),
                weight=decimal_text("weight_text"),
            )
        )
    )


def _read_records_and_headers(
    spark: SparkSession, folder: str, line_end: str | None
) -> tuple[DataFrame, DataFrame]:
    """Read all records and each file's header as string arrays, widening the schema until every header fits."""
    schema_width = _INITIAL_SCHEMA_WIDTH
    while True:
        columns = [f"c{i}" for i in range(schema_width)]
        schema = ", ".join(
            f"{column} STRING" for column in [*columns, "_corrupt_record"]
        )
        options = {
            "escape": '"',
            "multiLine": True,
            "lineSep": line_end,
            "recursiveFileLookup": True,
        }
        records = spark.read.csv(folder, schema, **options).select(
            *named(
                file="_metadata.file_path",
                cells=f"array({', '.join(columns)})",
                commas="regexp_count(_corrupt_record, ',')",
                place="monotonically_increasing_id()",
            )
        )
        headers = checkpoint(earliest_per_key(records, ["file"], ["place"]))
        max_header_width = (headers.agg(F.max("commas")).first()[0] or 0) + 1
        if max_header_width <= schema_width:
            missing_expr = (
                f"array_join(array_except(array{REQUIRED_COLUMNS}, cells), ',')"
            )
            return records.select("file", "cells"), headers.select(
                "file", *named(header="cells", missing=missing_expr)
            )
        schema_width = max_header_width
