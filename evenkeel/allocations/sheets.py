"""Parse raw sheet grids into typed, validated lines.

Each sheet is a single input row, so parsing and validation need no shuffle.
"""

from pyspark.sql import DataFrame

from evenkeel.functions import first_match, named
from evenkeel.functions.numbers import decimal_text
from evenkeel.operators.columns import evaluate_once

LABEL_COLUMNS = ("stock_nm", "category_1", "category_2")
WEIGHT_TOLERANCE = 1e-9

HEADER = "get(cells, 0)"
BODY = "slice(cells, 2, size(cells))"
HAS_REQUIRED_COLUMNS = f"(array_contains({HEADER}, 'ticker') AND array_contains({HEADER}, 'weight')) IS TRUE"

SHEET_VALIDATION_RULES = {
    "missing_column": "NOT has_columns",
    "empty": "line_count = 0",
    "bad_weight": "exists(lines, line -> line.weight IS NULL)",
    "blank_ticker": "array_contains(lines.ticker, '')",
    "duplicate_ticker": "size(array_distinct(lines.ticker)) < line_count",
    "negative_weight": "array_min(lines.weight) < 0",
    "overweight": f"weight_sum > 1 + {WEIGHT_TOLERANCE}D",
}


def parse_sheets(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet, with a ``lines`` array and the first failed rule (or 'ok') as ``verdict``.

    Columns are resolved by header name. A column missing from the header is null, while a missing
    cell is ''. Text values are never trimmed or converted.
    """
    column_names = ("ticker", "weight", *LABEL_COLUMNS)
    cell_exprs = {
        n: f"IF({n}_at > 0, coalesce(get(line, {n}_at - 1), ''), NULL)"
        for n in column_names
    }
    fields = {
        "line_no": "i + 1",
        "ticker": cell_exprs["ticker"],
        "weight_text": cell_exprs["weight"],
        "weight": decimal_text(cell_exprs["weight"]),
        **{name: cell_exprs[name] for name in LABEL_COLUMNS},
    }
    line_struct = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in fields.items()) + ")"
    )
    indexed_sheets = sheets.select(
        "*",
        *named(
            **{f"{n}_at": f"int(array_position({HEADER}, '{n}'))" for n in column_names}
        ),
    )
    parsed_sheets = evaluate_once(
        indexed_sheets,
        lines=f"transform({BODY}, (line, i) -> {line_struct})",
        has_columns=HAS_REQUIRED_COLUMNS,
    )
    return parsed_sheets.select(
        "sheet_id",
        "account_id",
        "saved_at",
        "lines",
        *named(
            line_count="bigint(size(lines))",
            weight_sum="aggregate(lines, 0D, (total, line) -> total + coalesce(line.weight, 0))",
            verdict=first_match(SHEET_VALIDATION_RULES, "ok"),
        ),
    )


def sheet_lines(parsed_sheets: DataFrame) -> DataFrame:
    """Explode the output of ``parse_sheets`` into one row per line."""
    return parsed_sheets.selectExpr(
        "sheet_id", "account_id", "saved_at", "inline(lines)"
    )


def summarize_sheet_validation(parsed_sheets: DataFrame) -> DataFrame:
    """Return each sheet's validation result, weight sum and duplicate tickers so its owner can fix it."""
    duplicates_expr = (
        "filter(tickers, (ticker, i) -> ticker != '' AND ticker = get(tickers, i + 1))"
    )
    return parsed_sheets.select("*", *named(tickers="sort_array(lines.ticker)")).select(
        "sheet_id",
        "account_id",
        "verdict",
        "line_count",
        *named(
            weight_sum="round(weight_sum, 8)",
            duplicates=f"array_join(array_distinct({duplicates_expr}), ',')",
        ),
    )
